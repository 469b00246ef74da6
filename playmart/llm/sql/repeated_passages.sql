-- Each document without the words of any 35-word window that starts in more than one place.
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row, start, count(*) OVER (PARTITION BY phrase) AS occurrences
    FROM (
        SELECT row, start, string_agg(word, ' ') OVER onward AS phrase, count(*) OVER onward AS length
        FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
        WINDOW onward AS (PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    )
    WHERE length = 35
), removed AS (
    SELECT row, list(DISTINCT start + step) AS positions
    FROM windows, range(35) AS steps(step)
    WHERE occurrences > 1
    GROUP BY row
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(len(positions), 0) AS n_removed,
    sha256(coalesce(array_to_string(
        list_filter(words, lambda word, position: NOT list_contains(coalesce(positions, []), position)), ' '
    ), '')) AS kept_sha256
FROM split LEFT JOIN removed USING (row)
