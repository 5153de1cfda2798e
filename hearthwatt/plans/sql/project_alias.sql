SELECT "TIMESTAMP" AS "timestamp", RAW_INTENSITY AS raw_intensity FROM activity
