"""SQL fragments shared by the DuckDB statements of the jobs."""

# Messages with their value decoded as UTF-8 text and a flag for one complete JSON object.
MESSAGES = """(SELECT * EXCLUDE (raw), CASE WHEN is_obj THEN raw END AS v, raw FROM (
  SELECT *, coalesce(json_valid(raw) AND json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT', false) AS is_obj
  FROM (SELECT *, try(decode(value)) AS raw FROM topic_records)))"""

# Entity mention messages whose docID, entity and category are all JSON strings.
VALID_MENTIONS = f"""(SELECT "partition", "offset", ts,
    json_extract_string(v, '$.docID') AS doc_id,
    json_extract_string(v, '$.entity') AS entity,
    json_extract_string(v, '$.category') AS category
  FROM {MESSAGES}
  WHERE topic = 'ner-finished' AND is_obj
    AND json_type(v, '$.docID') = 'VARCHAR' AND json_type(v, '$.entity') = 'VARCHAR'
    AND json_type(v, '$.category') = 'VARCHAR')"""

DISTINCT_BLOCKS = "(SELECT DISTINCT * FROM doc_blocks)"

# Lexicon words trimmed and lower-cased, weights averaged over senses.
LEXICON_WEIGHTS = r"""(SELECT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word,
    avg(polarity) AS wp, avg(subjectivity) AS ws FROM lexicon GROUP BY 1)"""


def lexicon_scores(source: str, key: str, text: str) -> str:
    """SQL of (key, polarity, subjectivity, n_matched) for ``text`` of ``source`` rows."""
    return rf"""(WITH src AS (SELECT {key} AS k, {text} AS txt FROM {source}),
  tk AS (SELECT k, list_transform(regexp_extract_all(txt, '[\p{{L}}\p{{N}}]+'), lambda x: lower(x)) AS toks FROM src WHERE txt IS NOT NULL),
  ex AS (SELECT k, toks[i] AS tok, CASE WHEN i > 1 AND toks[i - 1] IN ('not', 'no', 'never') THEN -0.5 ELSE 1.0 END AS f
         FROM (SELECT k, toks, unnest(range(1, len(toks) + 1)) AS i FROM tk)),
  m AS (SELECT k, avg(wp * f) AS p, avg(ws) AS s, count(*) AS n FROM ex JOIN {LEXICON_WEIGHTS} lw ON ex.tok = lw.word GROUP BY k)
  SELECT src.k AS {key},
    CASE WHEN src.txt IS NULL THEN NULL ELSE coalesce(m.p, 0.0) END AS polarity,
    CASE WHEN src.txt IS NULL THEN NULL ELSE coalesce(m.s, 0.0) END AS subjectivity,
    CAST(coalesce(m.n, 0) AS INTEGER) AS n_matched
  FROM src LEFT JOIN m ON src.k = m.k)"""
