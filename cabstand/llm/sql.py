"""DuckDB reference versions of the corpus queries expressible in SQL. Tests run them against a ``documents`` view."""

JACCARD_COMPONENTS = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id,
               regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+') AS w
        FROM documents),
    sets AS MATERIALIZED (
        SELECT doc_id,
               CASE WHEN len(w) = 0 THEN []
                    WHEN len(w) < 4 THEN [array_to_string(w, ' ')]
                    ELSE list_distinct([z[1] || ' ' || z[2] || ' ' || z[3] || ' ' || z[4]
                                        FOR z IN list_zip(w, w[2:], w[3:], w[4:], true)])
               END AS shingles
        FROM words),
    entries AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets
        UNION
        SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""
