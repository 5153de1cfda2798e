"""Generate small source tables of edge-case rows.

All data is synthetic, including the truncated and malformed JSON strings. Timestamps cluster
around minute, hour and day boundaries and fall in a daylight-saving gap; values hit every
threshold; any field may be null; and there are duplicate rows and keys.
"""

import math
import random
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us")
TEXT = pa.string()
FLAG = pa.bool_()
ZONED_TIME = pa.timestamp("us", "UTC")
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()


def _message_schema(**measures: pa.DataType) -> pa.Schema:
    metadata = {"home_id": LONG, "device_id": LONG, "received_at": TIME}
    return pa.schema({"timestamp": TIME, "area": TEXT, **measures, **metadata})


SCHEMAS = {
    "electricity": _message_schema(power=DOUBLE, energy=DOUBLE, voltage=DOUBLE),
    "temperature_and_humidity": _message_schema(
        temperature=DOUBLE, humidity=DOUBLE, battery=INT
    ),
    "air_quality": _message_schema(co2=INT, pm25=DOUBLE),
    "motion_sensor": _message_schema(occupancy=FLAG, illuminance=INT, battery=INT),
    "presence": _message_schema(occupied=FLAG),
    "contact_sensors": _message_schema(contact=FLAG, battery=INT),
    "smart_bulbs": _message_schema(state=TEXT, brightness=INT),
    "buttons": _message_schema(gesture=TEXT, battery=INT),
    "iot_device_uptime": _message_schema(uptime_s=LONG, firmware=TEXT),
    "zigbee_devices": _message_schema(
        friendly_name=TEXT,
        device_type=TEXT,
        parent_id=LONG,
        link_quality=INT,
        model=TEXT,
        firmware=TEXT,
        load_kind=TEXT,
        definition=TEXT,
    ),
    "activity": pa.schema(
        {
            "TIMESTAMP": TIME,
            **dict.fromkeys(["RAW_INTENSITY", "STEPS", "HEART_RATE", "RAW_KIND"], INT),
            **dict.fromkeys(["HOME_ID", "USER_ID", "DEVICE_ID"], LONG),
            "SYNCED_AT": TIME,
        }
    ),
}

START = datetime(2024, 3, 28)
DAYS = 6
EDGE_AREAS = [
    "Kitchen",
    "kitchen ",
    "",
    "  ",
    "\t",
    "büro",
    "büro",
    'a/"b"',
    "～",
    "\U0001f6cf",
]
EDGE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 30),
    datetime(1970, 1, 1),
    datetime(2000, 1, 1, 0, 3),
    datetime(2019, 12, 31, 23, 59, 59, 999_999),
    datetime(2020, 1, 1),
    datetime(2024, 3, 10, 2, 30, 45),
    datetime(2024, 4, 3),
    datetime(2031, 5, 5),
]
EDGE_FLOATS = [math.nan, math.inf, -math.inf, 0.0, -0.0]
EDGE_WATTS = [0.0, 10.0, 10.5, 1499.5, 1500.0, 2000.0, -3.25]
EDGE_DEGREES = [-100.0, -50.0, -0.5, 100.0, 100.5]
DEVICE_DEFINITIONS = [
    '{"exposes": [{"property": "power", "unit": "W"}, {"property": "power", "unit": "W"}]}',
    '{"exposes": [{"property": "t\\u00e9", "unit": "\\u00b0C"}, {"property": "té"}]}',
    '{"exposes": [{"property": "a", "unit": 5}, {"property": 7, "unit": "V"}, 3, null, "x", []]}',
    '{"exposes": [{"property": "", "unit": ""}, {"property": "null", "unit": "true"}]}',
    '{"exposes": [{"Property": "case"}, {"property": {"nested": "x"}}, {"property": null}]}',
    ' \n{"exposes": [{"property": "padded", "unit": null}]}\t',
    '{"exposes": [{"property": "trailing"}]} and more',
    '{"exposes": [{"property": "closed twice"}]}}',
    '{"exposes": [{"property": "cut off"}, {"prop',
    "{'exposes': [{'property': 'single quotes'}]}",
    '[{"exposes": [{"property": "in a list"}]}]',
    '{"exposes": {"property": "no list"}}',
    '{"exposes": []}',
    "{}",
    "null",
    "",
]


def write_table(
    path: Path, name: str, rows: Iterable[dict], time_type: pa.DataType = TIME
) -> None:
    """Write ``rows`` to a Parquet file with the schema of source ``name``; missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    fields = (
        field.with_type(time_type) if field.type == TIME else field
        for field in SCHEMAS[name]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)


def write_folder(
    folder: Path, tables: dict[str, list[dict]], time_type: pa.DataType = TIME
) -> str:
    """Write every source table to ``folder``; those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []), time_type)
    return str(folder)


class EdgeCaseGenerator:
    """Generates random source tables, deterministically for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(
        self, default: object, alternatives: Sequence, rate: float = 0.05
    ) -> object:
        return (
            self.random.choice(alternatives) if self.random.random() < rate else default
        )

    def time(self) -> datetime:
        choice = self.random.choice
        hour = choice([0, 1, 2, 3, 22, 23, self.random.randrange(24)])
        minute = choice(
            [0, 2, 10, 15, 30, 45, 58, 59, *self.random.sample(range(60), 6)]
        )
        seconds = choice([0, 0, 0, 5, self.random.randrange(60)])
        time_of_day = timedelta(hours=hour, minutes=minute, seconds=seconds)
        offset = timedelta(
            days=self.random.randrange(DAYS), microseconds=choice([0, 0, 1, -1])
        )
        return self.mostly(START + time_of_day + offset, EDGE_TIMES, 0.01)

    def dirty(
        self, rows: list[dict], measure_cols: Sequence[str], arrival_col: str
    ) -> list[dict]:
        """Inject nulls and duplicates, either exact or with a different arrival time or value."""
        rows = [
            {name: self.mostly(v, [None], 0.02) for name, v in row.items()}
            for row in rows
        ]
        for row in self.random.sample(rows, len(rows) // 8):
            changed_cols = self.random.sample(
                [*measure_cols, arrival_col], self.random.randrange(3)
            )
            rows.append(
                row | {name: self.random.choice(rows)[name] for name in changed_cols}
            )
        self.random.shuffle(rows)
        return rows

    def messages(
        self,
        count: int,
        num_devices: int,
        generate_measures: Callable[[int, datetime], dict],
    ) -> list[dict]:
        rows = []
        for _ in range(count):
            device = self.random.randrange(num_devices) - 1
            time = self.time()
            delay = self.mostly(1, [60, 61, -60, -61, 86_400, 300_000], 0.4)
            values = generate_measures(device, time)
            rows.append(
                {
                    "timestamp": time,
                    "area": self.mostly(("kitchen", "台所")[device % 2], EDGE_AREAS),
                    "home_id": self.mostly(int(device % 5 == 3), [-7, 2**63 - 1]),
                    "device_id": self.mostly(device, [2**63 - 1, -(2**63)], 0.01),
                    "received_at": time + timedelta(seconds=delay),
                    **values,
                }
            )
        return self.dirty(rows, list(values), "received_at")

    def electricity(self, device: int, time: datetime) -> dict:
        choice = self.random.choice
        default_power = choice([*EDGE_WATTS, self.random.uniform(-90, 2600)])
        # Meter 1 stays between the overload thresholds for days, and meter 3 is constant.
        power = {1: self.mostly(1700.0, [100.0, 2100.0], 0.01), 3: 42.0}.get(
            device, default_power
        )
        energy = (
            abs(time - START) // timedelta(hours=1) % 50 * choice([1, 1, 1, 0.5, 0.25])
        )
        return {
            "power": (
                power
                if device in (1, 3)
                else self.mostly(power, [*EDGE_FLOATS, 6553.5], 0.02)
            ),
            "energy": self.mostly(energy, [*EDGE_FLOATS, -1.0]),
            "voltage": self.mostly(230.0, EDGE_FLOATS),
        }

    def climate(self, device: int, time: datetime) -> dict:
        varying_temp = self.random.choice([*EDGE_DEGREES, self.random.uniform(-9, 30)])
        stuck_temp = float(time.day // 2)
        return {
            "temperature": self.mostly(
                stuck_temp if device == 0 else varying_temp, EDGE_FLOATS
            ),
            "humidity": self.mostly(self.random.uniform(0, 100), EDGE_FLOATS),
            "battery": self.battery(time),
        }

    def battery(self, time: datetime) -> int:
        return self.mostly(
            80 - abs(time - START).days % 80, [-1, 0, 60, 100, 101], 0.01
        )

    def uptime(self, device: int, time: datetime) -> dict:
        """Generate an uptime reading; devices on one circuit restart at nearly the same times."""
        period = (7, 11, 19, 1000)[device % 4] * 3600
        uptime_s = (
            int((time - START).total_seconds()) - 30 * (device // 4) ** 2
        ) % period
        firmware = self.random.choice(["1.9", "1.10", ""])
        return {
            "uptime_s": self.mostly(uptime_s, [-5, 10**9, 2**62], 0.02),
            "firmware": firmware,
        }

    def listing(self, device: int, time: datetime) -> dict:
        choice = self.random.choice
        return {
            "friendly_name": self.mostly("plug", ["Plug", "x" * 800], 0.2),
            "device_type": self.mostly(
                "Router", ["Coordinator", "coordinator", "EndDevice"], 0.3
            ),
            "parent_id": choice(
                [device + 1, device + 1, device - 2, self.random.randrange(70)]
            ),
            "link_quality": self.random.randrange(256),
            "model": choice(["A", "a", "B"]),
            "firmware": f"1.{time.day // 3}",
            "load_kind": choice(["fridge", "Fridge", "", None]),
            "definition": choice(DEVICE_DEFINITIONS),
        }

    def activity(self) -> list[dict]:
        choice, rows = self.random.choice, []
        for user in range(3):
            for night in range(DAYS - 1):
                time = START + timedelta(
                    days=night, hours=22, minutes=self.random.randrange(90)
                )
                for _ in range(choice([70, 150, 220])):
                    time += timedelta(minutes=self.mostly(1, [2, 29, 30, 31], 0.02))
                    event_time = time + timedelta(seconds=choice([0, 59]))
                    rows.append(
                        {
                            "TIMESTAMP": self.mostly(event_time, EDGE_TIMES, 0.01),
                            "RAW_INTENSITY": choice(
                                [-1, 0, 19, 20, self.random.randrange(256)]
                            ),
                            "STEPS": choice([-1, 0, 0, 17]),
                            "HEART_RATE": choice([0, 1, 254, 255, *range(50, 90)]),
                            "RAW_KIND": self.mostly(
                                choice([4, 5]), [1, 2, 3, 112], 0.15
                            ),
                            "HOME_ID": self.mostly(user // 2, [-7], 0.01),
                            "USER_ID": user,
                            "DEVICE_ID": self.mostly(user, [0, 9]),
                            "SYNCED_AT": START
                            + timedelta(days=night + choice([1, 2, 4])),
                        }
                    )
        return self.dirty(
            rows, ["RAW_INTENSITY", "STEPS", "HEART_RATE", "RAW_KIND"], "SYNCED_AT"
        )

    def air(self, device: int, time: datetime) -> dict:
        return {
            "co2": self.random.choice([400, 1000, 1001]),
            "pm25": self.random.random(),
        }

    def motion(self, device: int, time: datetime) -> dict:
        has_motion = self.mostly(True, [False], 0.3)
        return {
            "occupancy": has_motion,
            "illuminance": time.hour,
            "battery": self.battery(time),
        }

    def radar(self, device: int, time: datetime) -> dict:
        return {"occupied": self.random.random() < 0.5}

    def contact(self, device: int, time: datetime) -> dict:
        is_closed = self.random.random() < (0.05 if device == 2 else 0.5)
        return {"contact": is_closed, "battery": self.battery(time)}

    def bulb(self, device: int, time: datetime) -> dict:
        states = ["ON", "OFF", " on", "oFF  ", "\tON", "ON\n", "o\ufb00", "unavailable"]
        return {"state": self.random.choice(states), "brightness": 1}

    def button(self, device: int, time: datetime) -> dict:
        gestures = ["single", "double", "hold", "release", "", "Single"]
        return {"gesture": self.random.choice(gestures), "battery": self.battery(time)}

    def tables(self) -> dict[str, list[dict]]:
        return {
            "electricity": self.messages(4000, 6, self.electricity),
            "temperature_and_humidity": self.messages(700, 5, self.climate),
            "air_quality": self.messages(700, 2, self.air),
            "motion_sensor": self.messages(1500, 5, self.motion),
            "presence": self.messages(500, 5, self.radar),
            "contact_sensors": self.messages(400, 8, self.contact),
            "smart_bulbs": self.messages(900, 6, self.bulb),
            "buttons": self.messages(500, 9, self.button),
            "iot_device_uptime": self.messages(900, 20, self.uptime),
            "zigbee_devices": self.messages(500, 60, self.listing),
            "activity": self.activity(),
        }
