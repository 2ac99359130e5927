"""DuckDB reference query for the corpus plan that can be fully expressed in plain SQL."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS list
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(list) - 4, 1) + 1), lambda place: array_to_string(list[place:place + 4], ' '))) AS shingle
    FROM words WHERE len(list) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
