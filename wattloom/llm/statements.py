"""Reference implementations of the corpus queries in DuckDB SQL, used to test the operators.

They prioritize clear correctness over performance and require a ``documents`` view.
"""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS MATERIALIZED (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS wording
    FROM placed
), repeated AS (
    SELECT row_no, place FROM windows WHERE len(wording) = 8
    QUALIFY count(*) OVER (PARTITION BY row_no, wording) > 1
), covered AS (
    SELECT row_no, count(DISTINCT inside) AS covered_words
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS inside FROM repeated)
    GROUP BY row_no
), echoed AS (
    SELECT row_no, count(*) AS echoes FROM windows WHERE wording[1] = wording[2] GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered_words, 0) AS n_repeat_words,
        coalesce(echoes, 0) AS n_echo_words,
        len(regexp_extract_all(content, '\p{Lu}')) AS n_capitals,
        len([word FOR word IN words IF regexp_matches(word, '\p{L}')]) AS n_letter_words,
        len([line FOR line IN lines IF suffix(line, '...') OR suffix(line, '…')]) AS n_cut_lines
    FROM texts LEFT JOIN covered USING (row_no) LEFT JOIN echoed USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * n_letter_words >= 80 * n_words
        AND 100 * (n_dup_lines - 1) <= 30 * n_lines
        AND 100 * n_cut_lines <= 30 * n_lines
        AND 100 * n_echo_words <= 30 * n_words
        AND 100 * n_capitals <= 50 * word_chars AS kept
FROM measured
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY len(shingle) = 5 OR place = 1
), sizes AS MATERIALIZED (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), pairs AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reachable AS (
    SELECT row_no, doc_id AS reached_id FROM texts
    UNION
    SELECT other, reached_id FROM reachable JOIN links ON one = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached_id) AS component_id
FROM texts JOIN reachable USING (row_no) LEFT JOIN sizes USING (row_no)
GROUP BY row_no, doc_id, size
"""
