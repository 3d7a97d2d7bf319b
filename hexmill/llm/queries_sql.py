"""DuckDB reference SQL for some of the queries, written independently of the operators."""

# Covers only the licence scan columns that depend solely on the base phrases.
BASE_LICENSE_PHRASES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), found AS (
    SELECT doc_id, len(w) AS n_words, list_filter(list_transform(w, lambda word, i: {
        'place': i - 1,
        'label': CASE
            WHEN word = 'cc' AND w[i + 1] = 'by' THEN 'cc-by'
            WHEN word = 'general' AND w[i + 1] = 'public' AND w[i + 2] = 'license' THEN 'gpl'
            WHEN word = 'all' AND w[i + 1] = 'rights' AND w[i + 2] = 'reserved' THEN 'reserved'
        END}), lambda hit: hit.label IS NOT NULL) AS hits
    FROM worded
)
SELECT doc_id, n_words, len(hits) AS n_base, hits[1].place AS first_word,
    hits[-1].place AS last_word,
    array_to_string(list_sort(list_distinct([hit.label FOR hit IN hits])), ',') AS base_labels
FROM found
"""
