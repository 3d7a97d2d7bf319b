import math
import random
import re

from hexmill.llm import queries, queries_sql
from hexmill.llm.license_templates import BASE_PHRASES, NOTICES, Template
from hexmill.llm.licenses import WORD_PATTERN, scan_licenses, tokenize_template
from tests.llm.samples import (
    assert_matches_sql,
    create_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, executed_plans


def scan_licenses_brute_force(doc_id, text):
    """Return the expected row for a document by comparing every block with every template."""
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    templates = {
        template: tokenize_template(template) for template in BASE_PHRASES + NOTICES
    }
    stride = max(map(len, templates.values()))
    blocks = [set(words[i : i + 2 * stride]) for i in range(0, len(words), stride)]
    base_offsets, scores = [], {}
    for template, phrase in templates.items():
        if template.verbatim:
            starts = (i for i, word in enumerate(words) if word == phrase[0])
            match_offsets = [i for i in starts if words[i : i + len(phrase)] == phrase]
            base_offsets += match_offsets if template in BASE_PHRASES else []
            scores |= {template: 1.0} if match_offsets else {}
        else:
            overlap = max(
                (len(block.intersection(phrase)) for block in blocks), default=0
            )
            if overlap >= math.ceil(85 * len(set(phrase)) / 100):
                scores[template] = overlap / len(set(phrase))
    base_labels = ",".join(
        sorted({match.label for match in scores if match in BASE_PHRASES})
    )
    labels = ",".join(sorted({match.label for match in scores}))
    offset_bounds = min(base_offsets, default=None), max(base_offsets, default=None)
    return (
        doc_id,
        len(words),
        len(base_offsets),
        *offset_bounds,
        base_labels,
        labels,
        max([0.0, *scores.values()]),
    )


def test_base_columns_match_reference_sql(spark, data_dir):
    result = queries.license_scan(spark, data_dir).drop("labels", "score")
    assert_matches_sql(result, queries_sql.BASE_LICENSE_PHRASES, data_dir)


def test_matches_hand_computed_examples(spark):
    rows = [
        (1, "Photo: CC-BY-SA.\nALL rights\nreserved; all rights reserved"),
        (2, "by cc, and all your rights are reserved"),
        (
            3,
            "Redistribution or use in source and binary form, with or without modification, are "
            "permitted provided the following conditions are met",
        ),
    ]
    expected = [
        (1, 10, 3, 1, 7, "cc-by,reserved", "cc-by,cc-by-sa,reserved", 1.0),
        (2, 8, 0, None, None, "", "", 0.0),
        (3, 20, 0, None, None, "", "bsd", 17 / 19),
    ]
    assert_rows_equal(scan_licenses(create_corpus_df(spark, rows)), expected)


def test_prefilters_keep_matches_at_any_offset(spark, no_broadcasts):
    rng = random.Random(0)
    rows = make_edge_case_rows()
    for seed in range(300):
        notices = rng.choices(BASE_PHRASES + NOTICES, k=3)
        parts = [
            apply_random_edits(notice.text, rng.choice([0, 0, 2, 4, 6]), seed)
            for notice in notices
        ]
        rows.append(
            (100 + seed, f" {generate_text(seed % 70, seed)} ".join(["", *parts]))
        )
    assert_rows_equal(
        scan_licenses(create_corpus_df(spark, rows)),
        [scan_licenses_brute_force(*row) for row in rows],
    )


def test_splits_lowercased_text_and_matches_only_ascii_letters(spark):
    texts = [f"{chr(code)}CC{chr(code)}BY{chr(code)}" for code in range(0x180)]
    texts += ["ALL RIGHTS RESERVED é", "ALL RİGHTS RESERVED", None]
    texts += ["KEEP IT", "\N{KELVIN SIGN}EEP IT"]
    rows = list(enumerate(texts))
    with executed_plans(spark) as plans:
        assert_rows_equal(
            scan_licenses(create_corpus_df(spark, rows)),
            [scan_licenses_brute_force(*row) for row in rows],
        )
    assert not any(
        "translate(" in plan or "regexp_extract_all(" in plan for plan in plans
    )
    result = scan_licenses(
        create_corpus_df(spark, rows), [Template("keep", "keep it", verbatim=True)], []
    )
    assert_rows_equal(
        result.filter("n_base > 0").select("doc_id"), [(texts.index("KEEP IT"),)]
    )


def test_non_ascii_template_letters_are_case_sensitive(spark):
    rows = [(1, "LICENCE D'ÉTAT"), (2, "licence d'état")]
    result = scan_licenses(
        create_corpus_df(spark, rows), [Template("state", "Licence d'État", True)], []
    )
    assert_rows_equal(result.select("doc_id", "labels"), [(1, "state"), (2, "")])


def test_text_column_is_scanned_and_tokenized_once(spark, output):
    rows = (
        make_edge_case_rows()
        + [(3, "cc by")] * 2
        + [(3, "by cc"), (None, "x all rights reserved x")]
    )
    create_corpus_df(spark, rows).write.parquet(output)
    with executed_plans(spark) as plans:
        result = scan_licenses(spark.read.parquet(output))
        assert_rows_equal(result, [scan_licenses_brute_force(*row) for row in rows])
    (scan_plan,) = [
        plan for plan in plans if re.search(r"ReadSchema: .*text:string", plan)
    ]
    assert not any(line.count("lower(") > 1 for line in scan_plan.splitlines())


def test_handles_empty_corpus(spark):
    assert_rows_equal(scan_licenses(create_corpus_df(spark, [])), [])
