"""DuckDB SQL reference implementations of selected corpus queries, over the same tables."""

import string

_LOWERED_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

EQUAL_TEXT_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_TEXT} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""

COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array({_LOWERED_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words[first:first + n_words - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS first FROM pieces), range(1, 6) AS lengths(n_words)
    WHERE first + n_words - 1 <= len(words)
    GROUP BY 1, 2 HAVING count(*) >= 100
),
candidates AS (SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM frequent WHERE len(words) > 1),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates AS shorter
    WHERE NOT EXISTS (
        FROM candidates AS longer
        WHERE longer.lang = shorter.lang AND len(longer.words) > len(shorter.words) AND longer.a >= shorter.a
          AND contains(' ' || longer.phrase || ' ', ' ' || shorter.phrase || ' ')
    )
),
weakest AS (
    SELECT cuts.lang, phrase, a, head.f AS l, rest.f AS r, n,
           CAST(CAST(1000 AS HUGEINT) * a * n // (CAST(head.f AS HUGEINT) * rest.f) AS BIGINT) AS score
    FROM cuts JOIN totals USING (lang)
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
