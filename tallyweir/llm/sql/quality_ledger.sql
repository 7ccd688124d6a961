WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
triples AS (
    SELECT row_no, unnest(range(len(words) - 2)) AS start,
           unnest([array_to_string(words[i + 1 : i + 3], ' ') FOR i IN range(len(words) - 2)]) AS triple
    FROM texts),
repeats AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(start, start + 3)) AS place
          FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1))
    GROUP BY row_no),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
           length(regexp_replace(body, '[^\p{Lu}]+', '', 'g')) AS n_capitals,
           len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullet_lines,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines
    FROM texts LEFT JOIN repeats USING (row_no)),
judged AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::INT
        + 4 * (10 * n_symbols > n_words)::INT
        + 8 * (word_chars / greatest(n_words, 1) NOT BETWEEN 2 AND 15)::INT
        + 16 * (2 * n_dup_lines > n_lines)::INT
        + 32 * (2 * n_capitals > n_letters)::INT
        + 64 * (2 * n_letters < greatest(word_chars, 1))::INT
        + 128 * (10 * n_bullet_lines > 9 * n_lines)::INT
        + 256 * (10 * n_ellipsis_lines > 3 * n_lines)::INT AS failure_bits
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       (failure_bits & (1 + 2)) != 0 AS base_failed,
       (failure_bits & (1 + 2 + 4 + 8 + 32 + 64)) = 0 AS kept,
       n_lines, n_letters, n_capitals, n_bullet_lines, n_ellipsis_lines, failure_bits
FROM judged
