"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id::VARCHAR AS id, text FROM documents
        UNION ALL SELECT 'item', item_id::VARCHAR, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT side, id, width, len(words) AS n_words, unnest(range(len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i + 1 : i + width], ' ')
            FOR i IN range(len(words) - width + 1)]) AS wording
    FROM texts, widths
), hits AS (
    SELECT d.id, i.id AS item_id, unnest(range(d.place, d.place + d.width)) AS word_no
    FROM runs d JOIN runs i USING (wording)
    WHERE d.side = 'document' AND i.side = 'item' AND i.width = least(i.n_words, 13)
), totals AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE side = 'document'
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([array_to_string(words[i + 1 : i + width], ' ')
            FOR i IN range(len(words) - width + 1)]) AS phrase
        FROM pieces, range(1, 6) AS widths(width)
    )
    GROUP BY lang, phrase HAVING f >= 100
), cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * c.f * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[: k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 :]
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts
WHERE NOT EXISTS (
    FROM counts longer
    WHERE longer.lang = cuts.lang AND longer.f >= a AND longer.phrase <> cuts.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' ')
)
QUALIFY rank <= 2000
"""
