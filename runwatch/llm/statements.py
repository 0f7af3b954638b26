"""Straightforward DuckDB SQL reference implementations of three corpus queries, used by the tests."""

from runwatch.llm.quality_rules import STOP_WORDS
from runwatch.llm.queries import BLOCKED_DOMAINS, URL_RULES

URL_VERDICTS_SQL = rf"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        list_filter({list(BLOCKED_DOMAINS)}, lambda listed: ends_with('.' || host, '.' || listed))[1] AS blocked_domain
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule,
    coalesce(rules.verdict, if(blocked_domain IS NULL, 'allow', 'block')) AS verdict, blocked_domain
FROM parts
LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

QUALITY_RULE_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, word, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
marked AS (
    SELECT doc_id, word, max(copies) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) > 1 AS repeated,
        lower(word) IN {tuple(sorted(STOP_WORDS))} AND (word = upper(word) OR word[2:] = lower(word[2:])) AS is_stop
    FROM (SELECT *, count(three) OVER (PARTITION BY doc_id, three) AS copies FROM windows)
),
counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats, 0)::BIGINT AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        concat_ws(',',
            if(n_words < 50, 'n_words', NULL),
            if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 10, 'mean_word_length', NULL),
            if(10 * n_symbols > n_words, 'symbol_ratio', NULL),
            if(5 * len(regexp_extract_all(body, '!')) > n_words, 'exclamation_ratio', NULL),
            if(20 * coalesce(stops, 0) < greatest(n_words, 1), 'stop_word_ratio', NULL),
            if(2 * n_repeat_words > n_words, 'repeat_word_ratio', NULL),
            if(10 * n_dup_lines > 3 * len(lines), 'dup_line_ratio', NULL),
            if(10 * len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦▪]\s'))) > 9 * len(lines),
                'bullet_line_ratio', NULL),
            if(10 * len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) > 3 * len(lines),
                'ellipsis_line_ratio', NULL)
        ) AS failed_rules
    FROM texts
    LEFT JOIN (
        SELECT doc_id, sum(length(word)) AS chars, count_if(repeated) AS repeats, count_if(is_stop) AS stops
        FROM marked GROUP BY doc_id
    ) USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM counts
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT *, regexp_replace(raw, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line
    FROM (
        SELECT doc_id, unnest(parts) AS raw, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
runs AS (
    SELECT doc_id, place, array_to_string(ahead[:size], chr(10)) AS run, places[:size] AS places
    FROM (
        SELECT doc_id, place, list(line) OVER three AS ahead, list(place) OVER three AS places
        FROM lines WHERE line <> ''
        WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    ), (VALUES (1), (2), (3)) AS sizes(size)
    WHERE size <= len(ahead) AND (size = 3 OR len(regexp_extract_all(run, '[^\x20\x09-\x0D]+')) >= 50)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(places) AS place, true AS gone
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1)
),
remaining AS (
    FROM (
        SELECT *, count(gone) OVER (PARTITION BY doc_id ORDER BY place) AS stretch
        FROM lines LEFT JOIN removed USING (doc_id, place)
    )
    WHERE gone IS NULL
    QUALIFY bool_or(line <> '') OVER (PARTITION BY doc_id, stretch)
)
SELECT doc_id, coalesce(cuts, 0)::INT AS n_removed_lines, if(cuts IS NULL, text, coalesce(rest, '')) AS text
FROM documents
LEFT JOIN (SELECT doc_id, count(*) AS cuts FROM removed GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, string_agg(raw, chr(10) ORDER BY place) AS rest FROM remaining GROUP BY doc_id) USING (doc_id)
"""
