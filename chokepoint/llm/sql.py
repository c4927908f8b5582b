"""DuckDB SQL reference queries that define the jobs' expected results independently of their algorithms."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS raw,
           generate_subscripts(string_split(text, chr(10)), 1) - 1 AS n
    FROM documents
), lines AS (
    SELECT *, regexp_replace(raw, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line FROM split
), long_lines AS (
    SELECT line, min([doc_id, n]) AS place FROM lines WHERE length(line) >= 16 GROUP BY line
), ends AS (
    SELECT *, unnest([left(line, 8), right(line, 8)]) AS untouched FROM long_lines
), near AS (
    SELECT greatest(a.place, b.place) AS place
    FROM ends a JOIN ends b
    ON a.untouched = b.untouched AND a.line != b.line AND length(a.line) - length(b.line) IN (0, 1)
    WHERE list_bool_or([
        left(a.line, i) = left(b.line, i) AND ends_with(b.line, a.line[i + 2:]) FOR i IN range(length(a.line))
    ])
), judged AS (
    SELECT *, [doc_id, n] AS here,
           line != '' AND (here > min([doc_id, n]) OVER (PARTITION BY line) OR [doc_id, n] IN (FROM near)) AS gone
    FROM lines
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(raw, chr(10) ORDER BY n) FILTER (NOT gone), '') AS text,
           list(n::INT ORDER BY n) FILTER (gone) AS removed_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(removed_lines, []) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

DEDUPLICATED_SUBSTRINGS = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS passage FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
), repeated AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM words ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeated) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len({_WORDS}) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM documents LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM lowered)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT source, target FROM common JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

BASE_QUALITY_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), trigrams AS (
    SELECT doc_id, place, [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS trigram
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 3))
    FROM (FROM trigrams QUALIFY count(*) OVER (PARTITION BY doc_id, trigram) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(*) AS repeats FROM covered GROUP BY doc_id) USING (doc_id)
"""
