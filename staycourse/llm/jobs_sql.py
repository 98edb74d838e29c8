"""DuckDB reference queries for the exact corpus jobs. Words are compared directly, never by hash."""

_WHITESPACE = r"\x20\x09-\x0D"


def _words(text_expr: str) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '[^{_WHITESPACE}]+')"


def _word_windows(width: int, text_expr: str = "text") -> str:
    """Build SQL for each ``word``, its position and the n-gram of up to ``width`` words it starts."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = {width} AS is_full
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_words(text_expr)} AS words FROM documents)
    )
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    )"""


def _covered_by_repeat(width: int) -> str:
    window_spec = f"PARTITION BY doc_id ORDER BY place ROWS {width - 1} PRECEDING"
    return f"bool_or(is_repeat) OVER ({window_spec})"


ARCHIVED_RECORDS = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
            if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL)
                AS refers_to
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM payloads"""

_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, phrase FROM ({_word_windows(4, _ASCII_LOWER)})
            WHERE is_full OR place = 1)
    ),
    links AS MATERIALIZED (
        SELECT a.doc_id AS reached, b.doc_id AS next
        FROM shingles a JOIN shingles b USING (phrase)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    paths(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, next FROM paths JOIN links USING (reached)
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM (SELECT doc_id, min(reached) AS component_id FROM paths GROUP BY doc_id)
    LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)"""

QUALITY_RESULTS = rf"""
    WITH marked AS (
        SELECT *, is_full AND count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS is_repeat,
            word = lag(word) OVER (PARTITION BY doc_id ORDER BY place) AS is_stutter,
            count(*) OVER (PARTITION BY doc_id, word) AS uses
        FROM ({_word_windows(5)})
    ),
    by_word AS (
        SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
            count(*) FILTER (is_covered) AS n_repeat_words,
            count(*) FILTER (is_stutter) AS stutters, coalesce(max(uses), 0) AS top_uses,
            count(*) FILTER (regexp_matches(word, '[\pL\p{{Nl}}\p{{No}}]')) AS letter_words
        FROM documents LEFT JOIN (SELECT *, {_covered_by_repeat(5)} AS is_covered FROM marked) USING (doc_id)
        GROUP BY doc_id
    ),
    by_line AS (
        SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
            list_filter(
                string_split(coalesce(text, ''), chr(10)), lambda l: len({_words("l")}) > 0
            ) AS lines,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            len(list_filter(lines, lambda l: regexp_matches(l, '^[{_WHITESPACE}]*[-*•] '))) AS bullets,
            len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[{_WHITESPACE}]*$'))) AS cuts
        FROM documents
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        NOT base_failed AND word_chars BETWEEN 2 * n_words AND 15 * n_words
            AND n_symbols <= greatest(5, 0.2 * n_words) AND letter_words >= 0.6 * n_words
            AND stutters <= greatest(3, 0.3 * n_words) AND top_uses <= greatest(10, 0.4 * n_words)
            AND greatest(n_dup_lines, cuts) <= greatest(2, 0.3 * len(lines))
            AND bullets <= greatest(3, 0.9 * len(lines)) AS kept
    FROM by_word JOIN by_line USING (doc_id)"""

WORDS_AFTER_DEDUP = f"""
    WITH marked AS (
        SELECT *, is_full AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
            AS is_repeat
        FROM ({_word_windows(20)})
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_covered) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_covered), ''))
            AS kept_sha256
    FROM documents LEFT JOIN (SELECT *, {_covered_by_repeat(20)} AS is_covered FROM marked) USING (doc_id)
    GROUP BY doc_id"""
