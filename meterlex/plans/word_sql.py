"""Expected-result SQL (DuckDB dialect): what each corpus query returns.

The SQL generates lemma candidates forwards, from each token through its exceptions
or suffix rules, exactly as the definition reads; the Spark jobs instead derive the
candidate table backwards from the dictionary. Agreement of the two is the test.

Tables: ``corpus_lines``, ``stop_words``, ``lexicon``, ``lemma_exceptions``,
``suffix_rules``.
"""

# Deleted punctuation: " ' , . : ; { } [ ] ? ! $ % &
# DuckDB's lower() lacks two Unicode special cases that the definition requires:
# dotted capital I becomes i + U+0307, and a word-final capital sigma becomes ς.
_NORMALIZE = """lower(
  regexp_replace(
    replace(translate(line, '"'',.:;{}[]?!$%&', ''), 'İ', 'i' || chr(775)),
    '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"""

LINES = f"""
norm AS (SELECT file_name, line_no, {_NORMALIZE} AS text FROM corpus_lines),
parts AS (SELECT file_name, line_no, string_split(text, ' ') AS p FROM norm),
tokens AS (
  SELECT file_name, line_no, CAST(unnest(range(1, len(p) + 1)) AS INTEGER) AS token_no, unnest(p) AS token
  FROM parts
),
kept AS (
  SELECT * FROM tokens WHERE token NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
),
entries AS (
  SELECT DISTINCT lemma, pos FROM lexicon
  WHERE pos IN ('n', 'v', 'a', 'r') AND sense_pos IN ('n', 'v', 'a', 's', 'r')
),
first_sense AS (
  SELECT lemma, pos, arg_min(sense_pos, sense_no) AS first_sense_pos, count(*) AS senses
  FROM (SELECT DISTINCT lemma, pos, sense_no, sense_pos FROM lexicon
        WHERE pos IN ('n', 'v', 'a', 'r') AND sense_pos IN ('n', 'v', 'a', 's', 'r'))
  GROUP BY lemma, pos
),
vocab AS (SELECT DISTINCT token AS form FROM kept)"""


def _candidates(name: str, forms: str, pos_filter: str) -> str:
    """CTE ``name``: counting candidates (form, pos, cand, ord) of the forms in ``forms``."""
    return f""",
{name}_raw AS (
  SELECT f.form, p.pos, f.form AS cand, 0 AS ord
  FROM {forms} f, (SELECT unnest(['n', 'v', 'a', 'r']) AS pos) p
  UNION ALL
  SELECT e.form, e.pos, e.lemma, e.ord FROM lemma_exceptions e WHERE e.form IN (SELECT form FROM {forms})
  UNION ALL
  SELECT f.form, r.pos, left(f.form, length(f.form) - length(r.suffix)) || r.replacement, r.ord
  FROM {forms} f JOIN suffix_rules r ON length(r.suffix) > 0 AND suffix(f.form, r.suffix)
  WHERE NOT EXISTS (SELECT 1 FROM lemma_exceptions x WHERE x.form = f.form AND x.pos = r.pos)
),
{name} AS (
  SELECT DISTINCT c.form, c.pos, c.cand, c.ord FROM {name}_raw c
  JOIN entries e ON e.lemma = c.cand AND e.pos = c.pos
  WHERE c.pos IN ({pos_filter})
)"""


ANNOTATED = (
    "WITH"
    + LINES
    + _candidates("cand_n", "vocab", "'n'")
    + """,
noun AS (
  SELECT v.form, coalesce(
    (SELECT arg_min(cand, (length(cand), ord, cand)) FROM cand_n c WHERE c.form = v.form), v.form) AS noun_lemma
  FROM vocab v
),
noun_forms AS (SELECT DISTINCT noun_lemma AS form FROM noun)"""
    + _candidates("cand_v", "noun_forms", "'v'")
    + """,
verb AS (
  SELECT f.form, coalesce(
    (SELECT arg_min(cand, (length(cand), ord, cand)) FROM cand_v c WHERE c.form = f.form), f.form) AS word
  FROM noun_forms f
)"""
    + _candidates("cand_all", "vocab", "'n', 'v', 'a', 'r'")
    + """,
best_cat AS (
  SELECT form, arg_min({'cand': cand, 'pos': pos},
                       (list_position(['n', 'v', 'a', 'r'], pos), ord, length(cand), cand)) AS b
  FROM cand_all GROUP BY form
),
category AS (
  SELECT v.form, coalesce(CASE s.first_sense_pos WHEN 'n' THEN 'noun' WHEN 'v' THEN 'verb'
                              WHEN 'a' THEN 'adjective' WHEN 'r' THEN 'adverb' END, 'noun') AS category,
         b.form IS NOT NULL AS known
  FROM vocab v
  LEFT JOIN best_cat b ON b.form = v.form
  LEFT JOIN first_sense s ON s.lemma = b.b.cand AND s.pos = b.b.pos
),
notes AS (
  SELECT v.form AS token, n.noun_lemma, w.word, c.category, c.known
  FROM vocab v JOIN noun n ON n.form = v.form JOIN verb w ON w.form = n.noun_lemma
  JOIN category c ON c.form = v.form
),
tagged AS (
  SELECT k.file_name, k.line_no, k.token_no, k.token, n.word, n.category
  FROM kept k JOIN notes n ON n.token = k.token WHERE n.word <> ''
)"""
)

NORMALIZE_TEXT = "WITH" + LINES + "\nSELECT file_name, line_no, text FROM norm"

TOKENIZE = "WITH" + LINES + "\nSELECT * FROM tokens"

REMOVE_STOPWORDS = "WITH" + LINES + "\nSELECT * FROM kept"

VOCABULARY_COUNTS = (
    "WITH"
    + LINES
    + "\nSELECT token, count(*) AS n, count(DISTINCT file_name) AS files FROM kept GROUP BY token"
)

LEXICON_FIRST_SENSES = "WITH" + LINES + "\nSELECT * FROM first_sense"

LEMMATIZE_NOUNS = ANNOTATED + "\nSELECT token, noun_lemma AS lemma FROM notes"

LEMMATIZE_VERBS = ANNOTATED + "\nSELECT token, noun_lemma, word FROM notes"

CATEGORIZE_WORDS = ANNOTATED + "\nSELECT token, category FROM notes"

TAG_TOKENS = ANNOTATED + "\nSELECT * FROM tagged"

WORD_COUNTS = ANNOTATED + "\nSELECT word, count(*) AS n FROM tagged GROUP BY word"

WORD_COUNTS_BY_CATEGORY = (
    ANNOTATED + "\nSELECT category, word, count(*) AS n FROM tagged GROUP BY category, word"
)

WORD_FREQUENCY_TOP_N = (
    ANNOTATED
    + """,
counts AS (SELECT word, count(*) AS n FROM tagged GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position, word, n
FROM counts ORDER BY n DESC, word LIMIT 20"""
)

TOP_WORDS_BY_CATEGORY = (
    ANNOTATED
    + """,
counts AS (SELECT category, word, count(*) AS n FROM tagged GROUP BY category, word)
SELECT * FROM (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY n DESC, word) AS INTEGER) AS rank,
         word, n FROM counts)
WHERE rank <= 20"""
)

LEMMA_CATEGORY_CONFLICTS = (
    ANNOTATED
    + """,
counts AS (SELECT category, word, count(*) AS n FROM tagged GROUP BY category, word)
SELECT word, list_sort(list(category)) AS categories, sum(n) AS n,
       arg_min(category, (-n, category)) AS top_category
FROM counts GROUP BY word HAVING count(*) >= 2"""
)

UNKNOWN_WORDS = (
    ANNOTATED
    + """
SELECT k.token, count(*) AS n, count(DISTINCT k.file_name) AS files
FROM kept k JOIN notes n ON n.token = k.token
WHERE NOT n.known AND k.token <> '' GROUP BY k.token"""
)

LEXICON_COVERAGE_BY_FILE = (
    ANNOTATED
    + """
SELECT k.file_name, count(*) AS kept, count(*) FILTER (WHERE n.known) AS known,
       count(*) FILTER (WHERE n.known) / count(*) AS coverage
FROM kept k JOIN notes n ON n.token = k.token
WHERE k.token <> '' GROUP BY k.file_name"""
)

TOP_WORDS_PER_FILE = (
    ANNOTATED
    + """,
counts AS (SELECT file_name, word, count(*) AS n FROM tagged GROUP BY file_name, word)
SELECT * FROM (
  SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS INTEGER) AS rank,
         word, n FROM counts)
WHERE rank <= 5"""
)

WORD_CONCORDANCE = (
    ANNOTATED
    + """
SELECT word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM tagged GROUP BY word, file_name"""
)

SPEAKER_PROFILES = (
    ANNOTATED
    + """,
marked AS (SELECT *, nullif(regexp_extract(line, '^([A-Z]{2,})[.]$', 1), '') AS tag FROM corpus_lines),
spoken AS (
  SELECT *, last_value(tag IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no) AS speaker FROM marked
)
SELECT s.file_name, s.speaker, count(DISTINCT CASE WHEN s.tag IS NOT NULL THEN s.line_no END) AS speeches,
       count(DISTINCT CASE WHEN t.word IS NOT NULL THEN s.line_no END) AS lines,
       count(t.word) AS words, count(DISTINCT t.word) AS vocabulary
FROM spoken s LEFT JOIN tagged t
  ON t.file_name = s.file_name AND t.line_no = s.line_no AND s.tag IS NULL AND NOT starts_with(s.line, '[')
WHERE s.speaker IS NOT NULL GROUP BY s.file_name, s.speaker"""
)

WORD_BIGRAMS = (
    ANNOTATED
    + """,
pairs AS (
  SELECT word AS first, lead(word) OVER (PARTITION BY file_name, line_no ORDER BY token_no) AS second
  FROM tagged
)
SELECT first, second, count(*) AS n FROM pairs WHERE second IS NOT NULL GROUP BY first, second"""
)

TF_IDF_BY_FILE = (
    ANNOTATED
    + """,
pairs AS (SELECT file_name, word, count(*) AS n FROM tagged GROUP BY file_name, word),
file_rows AS (SELECT file_name, sum(n) AS rows FROM pairs GROUP BY file_name),
doc_freq AS (SELECT word, count(*) AS df FROM pairs GROUP BY word),
nfiles AS (SELECT count(*) AS f FROM file_rows)
SELECT p.file_name, p.word, p.n, p.n / r.rows AS tf, d.df,
       ln((SELECT f FROM nfiles) / d.df) AS idf,
       p.n / r.rows * ln((SELECT f FROM nfiles) / d.df) AS tf_idf
FROM pairs p JOIN file_rows r USING (file_name) JOIN doc_freq d USING (word)"""
)

CATEGORY_SHARE_BY_FILE = (
    ANNOTATED
    + """
SELECT file_name, count(*) AS tokens,
       count(*) FILTER (WHERE category = 'noun') AS nouns,
       count(*) FILTER (WHERE category = 'verb') AS verbs,
       count(*) FILTER (WHERE category = 'adjective') AS adjectives,
       count(*) FILTER (WHERE category = 'adverb') AS adverbs,
       count(*) FILTER (WHERE category = 'noun') / count(*) AS noun_share
FROM tagged GROUP BY file_name"""
)

# Exact figures that the approximate jobs are checked against.
DISTINCT_TOKENS_PER_FILE_EXACT = (
    "WITH"
    + LINES
    + """
SELECT file_name, count(*) AS tokens, CAST(count(DISTINCT token) AS DOUBLE) AS distinct_tokens
FROM kept WHERE token <> '' GROUP BY file_name"""
)

DROP_EMPTY_TOKENS = "WITH" + LINES + "\nSELECT * FROM kept WHERE token <> ''"
