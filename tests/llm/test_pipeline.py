"""Each pipeline stage handles its injected test documents and leaves the others unchanged."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from hearthwatt.llm.corpus import PACKING_TOKENIZER, read_table
from hearthwatt.llm.tokenizing import resolve_vocabulary_path
from tests.compare import query_duckdb, assert_rows, collect_rows
from tests.llm.texts import create_documents_df, split, with_clashing_columns


def test_each_stage_handles_its_injected_documents(spark, sample, tmp_path):
    sql = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality AND n_chars > 3000"
    # Reversing the word order preserves quality but avoids matching other documents in the corpus.
    base_rows = query_duckdb(sample, f"{sql} ORDER BY 1")[:60:15]
    a, b, c, d = (" ".join(text.split()[::-1]) for (text,) in base_rows)
    (benchmark_text,) = query_duckdb(
        sample, "SELECT text FROM benchmark ORDER BY length(text) DESC"
    )[0]
    injected = {
        -6: a,
        -5: f"{a} again",
        -4: b,
        -3: f"{c}\n{' '.join(b.split()[:60])}",
        -2: f"{benchmark_text}\n{d}",
        -1: " ".join(f"{word.upper()}!!" for word in d.split()),
    }
    table = pq.read_table(f"{sample}/documents.parquet")
    new_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected.items()
    ]
    table = pa.concat_tables([table, pa.Table.from_pylist(new_rows, table.schema)])
    pq.write_table(table, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample}/{name}.parquet", tmp_path)

    docs_df = read_table(spark, str(tmp_path), "documents")
    stage_outputs = []
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(
            dict(collect_rows(docs_df.filter("doc_id < 0").select("doc_id", "text")))
        )

    assert stage_outputs[0] == {
        doc_id: injected[doc_id] for doc_id in (-6, -5, -4, -3, -2)
    }
    assert stage_outputs[1] == {doc_id: injected[doc_id] for doc_id in (-6, -4, -3, -2)}
    assert stage_outputs[2] == stage_outputs[1] | {-3: f"{c}\n"}
    assert stage_outputs[3] == stage_outputs[2] | {-2: d}
    packed_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path)).filter("doc_id < 0")
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_TOKENIZER))
    expected_lengths = [
        (doc_id, len(tokenizer.encode(text)) + 1)
        for doc_id, text in stage_outputs[3].items()
    ]
    assert_rows(packed_df.groupBy("doc_id").sum("length"), expected_lengths)


def test_span_removal_keeps_edge_case_rows_and_columns_but_drops_emptied_documents(
    spark, sample
):
    (benchmark_text,) = query_duckdb(
        sample, "SELECT text FROM benchmark ORDER BY length(text) DESC"
    )[0]
    assert len(split(benchmark_text)) >= 20
    edge_cases = [(1, None), (2, ""), (None, "nameless"), (3, "twice"), (3, "twice")]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [*edge_cases, (4, benchmark_text), (5, benchmark_text)]
        )
    )
    for stage, extra_rows in (
        (corpus_pipeline.deduplicate_passages, [(4, benchmark_text)]),
        (corpus_pipeline.remove_benchmark, []),
    ):
        result_df = stage(spark, docs_df, sample)
        assert result_df.columns == docs_df.columns
        expected = [(*row, "my n_words") for row in edge_cases + extra_rows]
        assert_rows(result_df.select("doc_id", "text", "n_words"), expected)


def test_pipeline_handles_nulls_and_empty_input(spark, holey_corpus, empty_corpus):
    assert (
        150
        < corpus_pipeline.run(spark, holey_corpus).select("doc_id").distinct().count()
        < 300
    )
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
