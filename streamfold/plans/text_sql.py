"""Reference SQL (DuckDB) for the text jobs.

Tokens: maximal runs of ``[A-Za-z0-9_]``, with a leading empty token for an
empty line or a line that starts with a separator and holds a word
character.
"""


def tokens(v: str) -> str:
    return (f"CASE WHEN {v} = '' OR regexp_matches({v}, '^[^A-Za-z0-9_]+[A-Za-z0-9_]') "
            f"THEN list_concat([''], regexp_extract_all({v}, '[A-Za-z0-9_]+')) "
            f"ELSE regexp_extract_all({v}, '[A-Za-z0-9_]+') END")


def utf16_length(v: str) -> str:
    return (f"CAST(length({v}) + length(regexp_replace({v}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) "
            f"AS INTEGER)")


LINES_CTE = """
lines AS (SELECT partition, "offset", ts, key, value FROM text_records WHERE value IS NOT NULL)
"""

TOKENS_CTE = LINES_CTE + f""",
toks AS (SELECT partition, "offset", ts, {tokens('lower(value)')} AS t FROM lines),
occ AS (SELECT partition, "offset", ts, unnest(t) AS word,
               CAST(unnest(range(len(t))) AS INTEGER) AS pos FROM toks)
"""

WORD_COUNT_SQL = "WITH " + TOKENS_CTE + """
SELECT word, count(*) AS n FROM occ GROUP BY word
"""

WORD_COUNT_CHANGELOG_SQL = "WITH " + TOKENS_CTE + """
SELECT partition, "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY ts, partition, "offset", pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM occ
"""

LINE_LENGTHS_SQL = "WITH " + LINES_CTE + f"""
SELECT partition, "offset", {utf16_length('value')} AS length FROM lines
"""

WORDS_PER_LINE_SQL = "WITH " + LINES_CTE + f"""
SELECT partition, "offset", CAST(len({tokens('lower(value)')}) AS INTEGER) AS words FROM lines
"""

LINES_CONTAINING_SQL = "WITH " + LINES_CTE + """
SELECT partition, "offset", value FROM lines WHERE contains(lower(value), lower('lantern'))
"""

ALL_WORDS_SQL = "WITH " + LINES_CTE + f""",
toks AS (SELECT partition, "offset", {tokens('value')} AS t FROM lines)
SELECT partition, "offset", CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word
FROM toks
"""

LATEST_LENGTH_BY_KEY_SQL = f"""
SELECT key, {utf16_length('arg_max(value, (ts, partition, "offset"))')} AS length
FROM text_records WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

TRANSCODE_WORD_COUNTS_SQL = "WITH " + TOKENS_CTE + """
SELECT encode(word) AS key, unhex(lpad(printf('%X', count(*)), 16, '0')) AS value
FROM occ GROUP BY word
"""

WORD_COUNT_DOCUMENTS_SQL = f"""
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS v FROM documents WHERE text IS NOT NULL),
occ AS (SELECT unnest({tokens('lower(v)')}) AS word FROM lines)
SELECT word, count(*) AS n FROM occ GROUP BY word
"""

INGEST_TEXT_LINES_SQL = """
WITH pieces AS (
  SELECT doc_id, regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS p FROM documents
  WHERE text IS NOT NULL),
kept AS (
  SELECT doc_id, CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS p FROM pieces)
SELECT doc_id, CAST(unnest(range(len(p))) AS INTEGER) AS line_no, unnest(p) AS value FROM kept
"""

DOCUMENT_KEYWORDS_SQL = """
WITH occ AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(text), '[A-Za-z0-9_]+')) AS word FROM documents),
tf AS (SELECT doc_id, word, count(*) AS n FROM occ GROUP BY ALL),
df AS (SELECT word, count(*) AS d FROM tf GROUP BY word),
scored AS (
  SELECT doc_id, word, n, n * ln((SELECT count(DISTINCT doc_id) FROM tf) / d) AS score FROM tf JOIN df USING (word)),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, word) AS pos FROM scored)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, word, n, score FROM placed WHERE pos <= 10
"""

WORD_TOPIC_SQL = "WITH lines AS (" + INGEST_TEXT_LINES_SQL + f"""),
occ AS (SELECT unnest({tokens('lower(value)')}) AS word FROM lines)
SELECT encode(word) AS key, unhex(lpad(printf('%X', count(*)), 16, '0')) AS value FROM occ GROUP BY word
"""

TRENDING_WORDS_SQL = "WITH " + TOKENS_CTE + """,
days AS (SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day FROM occ WHERE word <> ''),
uses AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, word FROM occ WHERE word <> ''),
compared AS (
  SELECT d.day, u.word, count(*) FILTER (u.day = d.day) AS a, count(*) FILTER (u.day < d.day) AS b
  FROM days d JOIN uses u ON u.day <= d.day GROUP BY ALL),
summed AS (
  SELECT *, sum(a) OVER (PARTITION BY day) AS c, sum(b) OVER (PARTITION BY day) AS d FROM compared),
scored AS (
  SELECT *, 2 * (a * ln(a * (c + d) / (c * (a + b)))
                 + CASE WHEN b > 0 THEN b * ln(b * (c + d) / (d * (a + b))) ELSE 0 END) AS score
  FROM summed WHERE a > 0 AND a * d > b * c)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY round(score, 6) DESC, word) AS INTEGER) AS pos,
       word, a AS n, b AS earlier, score
FROM scored QUALIFY pos <= 10
"""
