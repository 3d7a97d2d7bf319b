from hashlib import sha256

import pyarrow.parquet as pq

import corpus_pipeline
from hexmill.runtime import materialize
from tests.llm.samples import make_edge_case_rows, generate_text
from tests.support import create_arrow_table, assert_rows_equal, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, key string, n_chars bigint"
BENCHMARK_TEXT = generate_text(30, 900)


def write_tables(data_dir, texts, items=((1, BENCHMARK_TEXT), (2, None))):
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(*row, None, "extra", row[1] and len(row[1]) or None) for row in texts],
        ),
        "labels": ("doc_id bigint, toxic int", [(101, 1), (100, 0), (102, None)]),
        "benchmark": ("item_id bigint, text string", items),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(create_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    paragraphs = [generate_text(60, seed) for seed in (901, 902, 903)]
    texts = {
        100: "\n".join(paragraphs),
        101: f"{generate_text(20, 904)} you stupid idiot, pathetic loser, disgusting scum",
        102: f"{generate_text(40, 905)}\n{paragraphs[0]} and more",
        103: "\n".join(paragraphs),
        104: " ".join(paragraphs),
        105: f"{generate_text(50, 906)} {BENCHMARK_TEXT} {generate_text(50, 907)}",
    }
    data_dir = write_tables(tmp_path, [*texts.items(), *make_edge_case_rows()])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, remaining_ids = docs.schema, set(texts)
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, (101, 103, 104, 105)):
        docs, remaining_ids = materialize(
            stage(spark, docs, data_dir)
        ), remaining_ids - {dropped_id}
        assert docs.schema == schema
        assert {row[0] for row in collect_rows(docs)} & set(texts) == remaining_ids

    expected_texts = {100: texts[100], 102: generate_text(40, 905)}
    id_filter = "doc_id BETWEEN 100 AND 105"
    assert_rows_equal(
        docs.filter(id_filter).select("text", "n_chars"),
        [(t, len(t)) for t in expected_texts.values()],
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    digests = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(
        encoded.filter(id_filter).select("doc_id", "decoded_sha256"), digests
    )


def test_detects_contamination_after_line_dedup_removes_a_benchmark_line(
    spark, tmp_path
):
    # The benchmark items and contaminated documents are synthetic.
    short_line = "The."
    long_line = generate_text(30, 910)
    items = {
        1: [generate_text(20, 911), short_line, generate_text(19, 912)],
        2: [long_line, generate_text(13, 913)],
        3: [generate_text(9, 914), short_line, generate_text(9, 915)],
    }
    contaminated = {
        n: [generate_text(40, 920 + n), *lines, generate_text(40, 930 + n)]
        for n, lines in items.items()
    }
    clean = {
        -1: [short_line, generate_text(40, 940)],
        4: [f"{generate_text(40, 941)} {generate_text(8, 911)}"],
    }
    texts = [
        (n, "\n".join(lines))
        for n, lines in (contaminated | clean | {0: [long_line]}).items()
    ]
    data_dir = write_tables(
        tmp_path, texts, [(n, "\n".join(lines)) for n, lines in items.items()]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = materialize(corpus_pipeline.dedup_lines(spark, docs, data_dir))
    expected_deduped = [
        (n, "\n".join(x for x in lines if x not in (short_line, long_line)))
        for n, lines in contaminated.items()
    ]
    assert_rows_equal(
        docs.filter("doc_id BETWEEN 1 AND 3").select("doc_id", "text"), expected_deduped
    )
    decontaminated = corpus_pipeline.decontaminate(spark, docs, data_dir)
    assert_rows_equal(decontaminated.select("doc_id"), [(n,) for n in clean])


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, []))
    assert result.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert_rows_equal(result, [])
