"""Reference SQL for the jobs whose answer is exact, in DuckDB's dialect.

Each constant computes, over the relevance tables registered as views under
their own names, the same rows as the job of the same name in
:mod:`shelfsense.plans.jobs`.  The tests run both and compare.  DuckDB's
regular expressions are RE2, where ``\\w``, ``\\d`` and ``\\s`` are ASCII, so
the Unicode classes are spelled out below.
"""

from __future__ import annotations

from shelfsense.functions.stopwords import ENGLISH_STOP_WORDS

# Unicode whitespace (the White_Space property) and the runs between it.
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
NS = f"[^{WS}]+"
# Unicode word characters.
WORD = r"[\p{L}\p{Nl}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}\x{200C}\x{200D}]"
BULLETS_IN = ", ".join(f"'Bullet{i:02d}'" for i in range(1, 10))
COLORS_IN = "'product_color', 'Color Family', 'Color/Finish', 'Color/Finish Family'"

RAW_PAIRS = """raw AS (
  SELECT id, product_uid, product_title, search_term, relevance, 'train' AS split, 0 AS split_ord
  FROM judged_pairs
  UNION ALL
  SELECT id, product_uid, product_title, search_term, CAST(NULL AS DOUBLE), 'test', 1
  FROM unjudged_pairs)"""

PAIRS = RAW_PAIRS + """,
pairs AS (
  SELECT * FROM raw
  WHERE id IS NOT NULL AND product_uid IS NOT NULL
    AND (split = 'test' OR (relevance IS NOT NULL AND NOT isnan(relevance)
                            AND relevance >= 1 AND relevance <= 3)))"""

BRANDS = """brands AS (
  SELECT product_uid, value AS brand FROM product_attrs
  WHERE name = 'MFG Brand Name' AND product_uid IS NOT NULL)"""

BULLET_ROWS = f"""bullet_rows AS (
  SELECT product_uid, name, value, attr_seq FROM product_attrs
  WHERE name IN ({BULLETS_IN})
    AND product_uid IN (SELECT product_uid FROM product_texts))"""

BULLETS = BULLET_ROWS + """,
bullets AS (
  SELECT product_uid, lower(string_agg(coalesce(value, 'nan'), ' ' ORDER BY attr_seq)) AS bullets
  FROM bullet_rows GROUP BY product_uid)"""

COLORS = f"""colors AS (
  SELECT product_uid, string_agg(v, ' ' ORDER BY v) AS color
  FROM (SELECT DISTINCT product_uid, coalesce(value, 'nan') AS v FROM product_attrs
        WHERE name IN ({COLORS_IN}) AND product_uid IS NOT NULL)
  GROUP BY product_uid)"""

ENRICHED = f"""{PAIRS},
{BRANDS},
{BULLETS},
{COLORS},
enriched AS (
  SELECT p.id, p.split, p.split_ord, p.product_uid, p.search_term, p.product_title, p.relevance,
         d.product_description, b.brand, bu.bullets, c.color
  FROM pairs p
  LEFT JOIN product_texts d ON d.product_uid = p.product_uid
  LEFT JOIN brands b ON b.product_uid = p.product_uid
  LEFT JOIN bullets bu ON bu.product_uid = p.product_uid
  LEFT JOIN colors c ON c.product_uid = p.product_uid)"""


def _ntok(x: str) -> str:
    return f"CAST(len(regexp_extract_all(coalesce({x}, 'null'), '{NS}')) AS BIGINT)"


def _qtoks(q: str) -> str:
    return (f"list_filter(regexp_extract_all(lower({q}), '{NS}'), "
            r"lambda qt: length(qt) >= 2 OR regexp_matches(qt, '^\p{Nd}+$'))")


def _hits(q: str, field: str) -> str:
    return (f"CAST(CASE WHEN {q} IS NULL OR {field} IS NULL THEN 0 "
            f"ELSE len(list_filter({_qtoks(q)}, lambda qt: contains({field}, qt))) END AS BIGINT)")


def _occ(q: str, field: str) -> str:
    f = f"lower({field})"
    return (f"CAST(CASE WHEN {q} IS NULL OR {field} IS NULL THEN 0 ELSE coalesce(list_sum(list_transform("
            f"{_qtoks(q)}, lambda qt: (length({f}) - length(replace({f}, qt, ''))) // length(qt))), 0) END AS BIGINT)")


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / {den} END"


def _glue(x: str) -> str:
    x = f"regexp_replace({x}, '({WORD})([A-Z]+)', '\\1 \\2', 'g')"
    x = f"regexp_replace({x}, '({WORD})\\.([A-Z]+)', '\\1 \\2', 'g')"
    return f"lower({x})"


_UNITS = (
    ("inches|inch|in|'", "in."), ("foot|feet|ft|''", "ft."), ("pounds|pound|lbs|lb", "lb."),
    ("ounces|ounce|oz", "oz."), ("centimeters|cm", "cm."), ("milimeters|mm", "mm."),
    ("(?:square|sq) ?\\.?(?:feet|foot|ft)", "sq.ft."), ("gallons|gallon|gal", "gal."),
    ("degrees|degree", "deg."), ("volts|volt", "volt."), ("watts|watt", "watt."),
    ("amperes|ampere|amps|amp", "amp."),
)


def _units(x: str) -> str:
    x = f"lower({x})"
    for spellings, suffix in _UNITS:
        pat = f"(\\p{{Nd}}+)( *)(?:{spellings})\\.?".replace("'", "''")
        x = f"regexp_replace({x}, '{pat}', '\\1{suffix} ', 'g')"
    return x


def _dims(x: str) -> str:
    x = f"lower({x})"
    x = f"regexp_replace({x}, '( +x +|\\*| +by +)', ' xby ', 'g')"
    x = f"regexp_replace({x}, 'x(\\p{{Nd}}+)', ' xby \\1', 'g')"
    x = f"regexp_replace({x}, '(\\p{{Nd}}+)x', '\\1 xby ', 'g')"
    return f"regexp_replace({x}, ' +', ' ', 'g')"


def _normalize(x: str) -> str:
    return _dims(_units(_glue(x)))


def _sql_list(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


BRAND_LOOKUP = f"WITH {BRANDS} SELECT product_uid, brand FROM brands"

ATTRIBUTES_IN_CATALOG = f"WITH {BULLET_ROWS} SELECT product_uid, name, value, attr_seq FROM bullet_rows"

CONCAT_BULLETS = f"WITH {BULLETS} SELECT product_uid, bullets FROM bullets"

CONCAT_COLORS = f"WITH {COLORS} SELECT product_uid, color FROM colors"

BRAND_CONFLICTS = f"""WITH {BRANDS}
SELECT product_uid, count(*) AS n_rows,
       CAST(count(DISTINCT brand) + max(CASE WHEN brand IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       coalesce(string_agg(DISTINCT brand, ' | ' ORDER BY brand), '') AS brands
FROM brands GROUP BY product_uid HAVING count(*) >= 2"""

ENRICH_PAIRS = f"""WITH {ENRICHED}
SELECT id, split, product_uid, search_term, product_title, relevance, product_description, brand,
       bullets, color FROM enriched"""

FIRST_SEEN_BRAND_CODES = f"""WITH {PAIRS}, {BRANDS},
r AS (SELECT p.id, p.split_ord, coalesce(b.brand, 'null') AS brand
      FROM pairs p LEFT JOIN brands b ON b.product_uid = p.product_uid),
f AS (SELECT brand, split_ord, id,
             row_number() OVER (PARTITION BY brand ORDER BY split_ord, id) AS rn FROM r),
c AS (SELECT brand, row_number() OVER (ORDER BY split_ord, id, brand) AS code FROM f WHERE rn = 1)
SELECT DISTINCT r.id, r.brand, CAST(c.code AS BIGINT) AS brand_feature FROM r JOIN c ON c.brand = r.brand"""

KEY_OVERLAP = """WITH k AS (
  SELECT product_uid, bit_or(b) AS mask FROM (
    SELECT DISTINCT product_uid, 1 AS b FROM judged_pairs WHERE product_uid IS NOT NULL
    UNION ALL SELECT DISTINCT product_uid, 2 FROM unjudged_pairs WHERE product_uid IS NOT NULL
    UNION ALL SELECT DISTINCT product_uid, 4 FROM product_attrs WHERE product_uid IS NOT NULL)
  GROUP BY product_uid),
m AS (SELECT range AS mask FROM range(1, 8))
SELECT (m.mask & 1) > 0 AS in_train, (m.mask & 2) > 0 AS in_test, (m.mask & 4) > 0 AS in_attributes,
       CAST(count(k.product_uid) AS BIGINT) AS n_products
FROM m LEFT JOIN k ON k.mask = m.mask GROUP BY m.mask"""

TOP_BRANDS = f"""WITH {BRANDS},
c AS (SELECT brand, count(*) AS n_rows FROM brands GROUP BY brand)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, brand ASC NULLS LAST) AS INTEGER) AS rank,
       brand, n_rows FROM c ORDER BY rank LIMIT 5"""

LABEL_HISTOGRAM = """WITH v AS (SELECT relevance AS x FROM judged_pairs WHERE relevance IS NOT NULL),
s0 AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
s AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM s0),
w AS (SELECT lo, (hi - lo) / 10 AS width FROM s),
b AS (SELECT least(CAST(floor((x - lo) / width) AS BIGINT) + 1, 10) AS bin FROM v, w)
SELECT CAST(g.range AS INTEGER) AS bin, w.lo + (g.range - 1) * w.width AS lower,
       w.lo + g.range * w.width AS upper, count(b.bin) AS n
FROM range(1, 11) g CROSS JOIN w LEFT JOIN b ON b.bin = g.range
WHERE w.lo IS NOT NULL
GROUP BY g.range, w.lo, w.width"""

TOP_QUERY_WORDS = f"""WITH {RAW_PAIRS},
words AS (SELECT unnest(regexp_split_to_array(lower(search_term), '[^a-z-]')) AS word
          FROM raw WHERE search_term IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM words
      WHERE word NOT IN ({_sql_list(ENGLISH_STOP_WORDS)}, '', 'x') GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY rank LIMIT 10"""

LENGTH_FEATURES = f"""WITH {ENRICHED}
SELECT id, split, CAST(length(coalesce(search_term, 'null')) AS BIGINT) AS len_of_search_term,
       {_ntok('search_term')} AS len_of_query, {_ntok('product_title')} AS len_of_title,
       {_ntok('product_description')} AS len_of_description, {_ntok('brand')} AS len_of_brand,
       {_ntok('bullets')} AS len_of_bullet
FROM enriched"""

TERM_HIT_FEATURES = f"""WITH {ENRICHED}
SELECT id, split, {_hits('search_term', 'product_title')} AS word_in_title,
       {_hits('search_term', 'product_description')} AS word_in_description,
       {_hits('search_term', 'brand')} AS word_in_brand,
       {_hits('search_term', 'bullets')} AS word_in_bullet,
       {_hits('search_term', 'color')} AS word_in_color
FROM enriched"""

TERM_OCCURRENCE_FEATURES = f"""WITH {ENRICHED}
SELECT id, split, {_occ('search_term', 'product_title')} AS query_in_title,
       {_occ('search_term', 'product_description')} AS query_in_description,
       {_occ('search_term', 'bullets')} AS query_in_bullet
FROM enriched"""

COVERAGE_RATIO_FEATURES = f"""WITH {ENRICHED},
f AS (SELECT id, split, {_ntok('search_term')} AS q,
             {_hits('search_term', 'product_title')} AS t,
             {_hits('search_term', 'product_description')} AS d,
             {_hits('search_term', 'brand')} AS b FROM enriched)
SELECT id, split, {_ratio('t', 'q')} AS ratio_title, {_ratio('d', 'q')} AS ratio_description,
       {_ratio('b', 'q')} AS ratio_brand FROM f"""

EXTENDED_RATIO_FEATURES = f"""WITH {ENRICHED},
f AS (SELECT id, split, {_ntok('search_term')} AS q, {_ntok('product_title')} AS lt,
             {_ntok('product_description')} AS ld, {_hits('search_term', 'bullets')} AS hb,
             {_occ('search_term', 'product_title')} AS ot,
             {_occ('search_term', 'product_description')} AS od,
             {_occ('search_term', 'bullets')} AS ob FROM enriched)
SELECT id, split, {_ratio('lt', 'q')} AS len_of_query_title, {_ratio('ld', 'q')} AS len_of_query_desc,
       {_ratio('hb', 'q')} AS ratio_bullet, {_ratio('ot', 'q')} AS rate_title,
       {_ratio('od', 'q')} AS rate_description, {_ratio('ob', 'q')} AS rate_bullet FROM f"""

QUERY_COVERAGE_FEATURES = f"""WITH {ENRICHED},
n AS (SELECT id, product_uid,
             {_normalize("coalesce(search_term, 'null')")} AS q,
             {_normalize("coalesce(product_title, 'null')")} AS t,
             {_normalize("coalesce(product_description, 'null')")} AS d,
             {_normalize("coalesce(brand, 'null')")} AS b FROM enriched),
f AS (SELECT id, product_uid, CAST(len(regexp_extract_all(q, '{NS}')) AS BIGINT) AS ql,
             {_hits('q', 't')} AS ht, {_hits('q', 'd')} AS hd, {_hits('q', 'b')} AS hb FROM n)
SELECT id, product_uid, {_ratio('ht', 'ql')} AS ratio_title, {_ratio('hd', 'ql')} AS ratio_description,
       {_ratio('hb', 'ql')} AS ratio_brand FROM f"""

SPLIT_GLUED_WORDS = f"SELECT product_uid, {_glue('product_description')} AS text FROM product_texts"

NORMALIZE_UNITS = f"""WITH {RAW_PAIRS}
SELECT product_title, {_units('product_title')} AS normalized
FROM (SELECT DISTINCT product_title FROM raw)"""

NORMALIZE_DIMENSIONS = f"""WITH {RAW_PAIRS}
SELECT product_title, {_dims('product_title')} AS normalized
FROM (SELECT DISTINCT product_title FROM raw)"""


def _grams_contiguous(t: str, n: int, backoff: bool = True) -> str:
    run = f"list_transform(range(1, len({t}) - {n - 2}), lambda i: array_to_string({t}[i:i + {n - 1}], ' '))"
    if not backoff:
        return f"CASE WHEN len({t}) < {n} THEN []::VARCHAR[] ELSE {run} END"
    return (f"CASE WHEN len({t}) = 0 THEN []::VARCHAR[] WHEN len({t}) < {n} "
            f"THEN [array_to_string({t}, ' ')] ELSE {run} END")


def _gram_counts(source: str, keys: str, toks: str, grams: str) -> str:
    return f"""k AS (SELECT {keys}, {toks} AS toks FROM {source}),
g AS (SELECT {keys}, unnest({grams}) AS gram FROM k)
SELECT {keys}, gram, count(*) AS n FROM g GROUP BY {keys}, gram"""


_TITLES = f"""WITH {RAW_PAIRS},
titles AS (SELECT DISTINCT product_uid, product_title FROM raw WHERE product_title IS NOT NULL),"""
_QUERIES = f"""WITH {RAW_PAIRS},
queries AS (SELECT DISTINCT search_term FROM raw WHERE search_term IS NOT NULL),"""

TITLE_TRIGRAM_COUNTS = _TITLES + "\n" + _gram_counts(
    "titles", "product_uid, product_title", f"regexp_extract_all(product_title, '{NS}')",
    _grams_contiguous("toks", 3))

DESCRIPTION_BIGRAM_COUNTS = "WITH " + _gram_counts(
    "(SELECT * FROM product_texts WHERE product_description IS NOT NULL)", "product_uid",
    f"regexp_extract_all(lower(product_description), '{NS}')", _grams_contiguous("toks", 2))

TITLE_SKIP_BIGRAM_COUNTS = _TITLES + "\n" + _gram_counts(
    "titles", "product_uid, product_title", f"regexp_extract_all(product_title, '{NS}')",
    "CASE WHEN len(toks) = 0 THEN []::VARCHAR[] WHEN len(toks) < 2 THEN [array_to_string(toks, ' ')] "
    "ELSE flatten(list_transform(range(1, len(toks)), lambda i: list_transform("
    "range(i + 1, least(i + 2, len(toks)) + 1), lambda j: toks[i] || ' ' || toks[j]))) END")

QUERY_MIXED_NGRAM_COUNTS = _QUERIES + "\n" + _gram_counts(
    "queries", "search_term", f"regexp_extract_all(search_term, '{NS}')",
    f"list_concat(toks, {_grams_contiguous('toks', 2, False)}, {_grams_contiguous('toks', 3, False)})")

QUERY_TERM_PAIR_COUNTS = _QUERIES + "\n" + _gram_counts(
    "queries", "search_term", f"regexp_extract_all(search_term, '{NS}')",
    "CASE WHEN len(toks) = 0 THEN []::VARCHAR[] WHEN len(toks) < 2 THEN [array_to_string(toks, ' ')] "
    "ELSE flatten(list_transform(range(1, len(toks)), lambda i: list_transform("
    "range(i + 1, len(toks) + 1), lambda j: toks[i] || ' ' || toks[j]))) END")

TITLE_TERM_TRIPLE_COUNTS = _TITLES + "\n" + _gram_counts(
    "titles", "product_uid, product_title", f"regexp_extract_all(product_title, '{NS}')",
    "CASE WHEN len(toks) = 0 THEN []::VARCHAR[] WHEN len(toks) < 3 THEN [array_to_string(toks, ' ')] "
    "ELSE flatten(flatten(list_transform(range(1, len(toks) - 1), lambda i: list_transform("
    "range(i + 1, len(toks)), lambda j: list_transform(range(j + 1, len(toks) + 1), "
    "lambda k: toks[i] || ' ' || toks[j] || ' ' || toks[k]))))) END")

RARE = f"""{RAW_PAIRS},
tok_counts AS (SELECT tok AS token, count(*) AS n
               FROM (SELECT unnest(string_split(product_title, ' ')) AS tok FROM raw
                     WHERE product_title IS NOT NULL) GROUP BY tok),
m AS (SELECT CAST(floor((CAST(1.0 AS DOUBLE) - CAST(0.9 AS DOUBLE)) * count(*)) AS BIGINT) AS m
      FROM tok_counts),
ranked AS (SELECT row_number() OVER (ORDER BY n, token) AS rank, token, n FROM tok_counts),
rare AS (SELECT CAST(rank AS BIGINT) AS rank, token, CAST(n AS BIGINT) AS n
         FROM ranked, m WHERE ranked.rank <= m.m),
stops AS (SELECT coalesce(list(token), []::VARCHAR[]) AS stops FROM rare)"""

RARE_TITLE_TOKENS = f"WITH {RARE} SELECT rank, token, n FROM rare"

DROP_STOP_TOKENS = f"""WITH {RARE}
SELECT product_title,
       array_to_string(list_filter(string_split(product_title, ' '),
                                   lambda x: NOT list_contains(stops.stops, x)), ' ') AS kept
FROM (SELECT DISTINCT product_title FROM raw WHERE product_title IS NOT NULL) t, stops"""

MODAL = f"""{RARE},
rows AS (SELECT search_term, product_title FROM raw
         WHERE search_term IS NOT NULL AND product_title IS NOT NULL),
kept AS (SELECT product_title, list_filter(string_split(product_title, ' '),
                                           lambda x: NOT list_contains(stops.stops, x)) AS toks
         FROM (SELECT DISTINCT product_title FROM rows) t, stops),
grams AS (SELECT product_title, unnest({_grams_contiguous('toks', 3)}) AS gram FROM kept),
cnt AS (SELECT r.search_term, g.gram, count(*) AS n FROM rows r JOIN grams g
        ON g.product_title = r.product_title GROUP BY r.search_term, g.gram),
best AS (SELECT search_term, gram, n,
                row_number() OVER (PARTITION BY search_term ORDER BY n DESC, gram) AS rn FROM cnt),
modal AS (SELECT q.search_term, b.gram AS alter_query, CAST(coalesce(b.n, 0) AS BIGINT) AS n
          FROM (SELECT DISTINCT search_term FROM rows) q
          LEFT JOIN best b ON b.search_term = q.search_term AND b.rn = 1)"""

MODAL_TITLE_TRIGRAM = f"WITH {MODAL} SELECT search_term, alter_query, n FROM modal"

_VALID = """valid AS (
  SELECT * FROM raw
  WHERE id IS NOT NULL AND product_uid IS NOT NULL
    AND (split = 'test' OR (relevance IS NOT NULL AND NOT isnan(relevance)
                            AND relevance >= 1 AND relevance <= 3)))"""

EXPAND_QUERIES = f"""WITH {MODAL}, {_VALID}
SELECT p.id, p.split, p.search_term, m.alter_query
FROM valid p LEFT JOIN modal m ON m.search_term = p.search_term"""

QUERY_EXPANSION_HITS = f"""WITH {MODAL}, {_VALID},
e AS (SELECT p.id, p.split, m.alter_query, p.product_title, d.product_description
      FROM valid p LEFT JOIN modal m ON m.search_term = p.search_term
      LEFT JOIN product_texts d ON d.product_uid = p.product_uid)
SELECT id, split, {_hits('alter_query', 'product_title')} AS alter_in_title,
       {_hits('alter_query', 'product_description')} AS alter_in_description FROM e"""

_WORDS = """SELECT word, CAST(count(*) + 1 AS BIGINT) AS freq
FROM (SELECT unnest(regexp_extract_all(lower({col}), '[a-z]+')) AS word FROM {table} {where})
GROUP BY word"""

WORD_FREQUENCY_MODEL = _WORDS.format(col="value", table="spelling_corpus", where="")

CATALOG_WORD_FREQUENCY = _WORDS.format(col="product_description", table="product_texts",
                                       where="WHERE product_description IS NOT NULL")

SPELL = f"""{RAW_PAIRS},
queries AS (SELECT DISTINCT search_term FROM raw WHERE search_term IS NOT NULL),
tokens AS (SELECT DISTINCT tok AS token
           FROM (SELECT unnest(regexp_extract_all(search_term, '{NS}')) AS tok FROM queries)
           WHERE regexp_matches(tok, '^\\p{{L}}+$')),
dict AS ({WORD_FREQUENCY_MODEL}),
cand AS (SELECT t.token, d.word, CAST(damerau_levenshtein(
                  regexp_replace(t.token, '[^\\x00-\\x7F]', '#', 'g'), d.word) AS INTEGER) AS distance,
                d.freq
         FROM tokens t CROSS JOIN dict d),
cands AS (SELECT * FROM cand WHERE distance <= 2),
ranked AS (SELECT token, word, distance,
                  row_number() OVER (PARTITION BY token ORDER BY distance, freq DESC, word) AS rn
           FROM cands),
best AS (SELECT t.token, coalesce(r.word, t.token) AS best, r.distance
         FROM tokens t LEFT JOIN ranked r ON r.token = t.token AND r.rn = 1)"""

SPELL_CANDIDATES = f"WITH {SPELL} SELECT token, word, distance, freq FROM cands"

BEST_SPELLING = f"WITH {SPELL} SELECT token, best, distance FROM best"

SPELLING_TIER_COUNTS = f"""WITH {SPELL},
tiers AS (SELECT * FROM (VALUES ('known'), ('one_edit'), ('two_edits'), ('none')) v(tier)),
t AS (SELECT CASE distance WHEN 0 THEN 'known' WHEN 1 THEN 'one_edit' WHEN 2 THEN 'two_edits'
                           ELSE 'none' END AS tier FROM best)
SELECT tiers.tier, CAST(count(t.tier) AS BIGINT) AS n_tokens
FROM tiers LEFT JOIN t ON t.tier = tiers.tier GROUP BY tiers.tier"""

CORRECT_QUERY_SPELLING = f"""WITH {SPELL},
toks AS (SELECT search_term,
                unnest(generate_series(1, len(regexp_extract_all(search_term, '{NS}')))) AS pos,
                unnest(regexp_extract_all(search_term, '{NS}')) AS tok FROM queries),
fixed AS (SELECT x.search_term, x.pos,
                 CASE WHEN regexp_matches(x.tok, '^\\p{{L}}+$') THEN coalesce(b.best, x.tok)
                      ELSE x.tok END AS t
          FROM toks x LEFT JOIN best b ON b.token = x.tok),
agg AS (SELECT search_term, string_agg(t, ' ' ORDER BY pos) AS corrected
        FROM fixed GROUP BY search_term)
SELECT q.search_term, coalesce(a.corrected, '') AS corrected
FROM queries q LEFT JOIN agg a ON a.search_term = q.search_term"""

INGEST_PAIRS = f"""WITH {PAIRS}
SELECT id, product_uid, product_title, search_term, relevance, split FROM pairs"""

INGEST_ATTRIBUTES = """SELECT product_uid, name, value, attr_seq FROM product_attrs
WHERE product_uid IS NOT NULL AND name IS NOT NULL"""

INGEST_HELD_OUT_GRADES = """SELECT id, relevance, (relevance IS NOT NULL AND relevance <> -1) AS scored
FROM held_out_grades WHERE id IS NOT NULL"""

STRATIFIED_FOLDS = """SELECT id, CAST((row_number() OVER (PARTITION BY relevance ORDER BY id) - 1) % 4 AS INTEGER)
       AS fold FROM judged_pairs"""


def _terms(x: str) -> str:
    return (f"list_filter(regexp_extract_all(lower({x}), '{WORD}{{2,}}'), "
            f"lambda w: NOT list_contains([{_sql_list(ENGLISH_STOP_WORDS)}], w))")


def _tfidf(fit: str, text: str, rows: str) -> str:
    return f"""WITH {RAW_PAIRS},
fit AS ({fit}),
n AS (SELECT count(*) AS n FROM fit),
dft AS (SELECT term, count(*) AS df FROM (SELECT unnest(list_distinct({_terms('t')})) AS term FROM fit)
        GROUP BY term),
idf AS (SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf FROM dft, n),
tf AS (SELECT id, split, term, count(*) AS tf
       FROM (SELECT id, split, unnest({_terms(text)}) AS term FROM {rows}) GROUP BY id, split, term),
w AS (SELECT tf.id, tf.split, tf.term, tf.tf * idf.idf AS raw FROM tf JOIN idf ON idf.term = tf.term),
nrm AS (SELECT id, split, sqrt(sum(raw * raw)) AS norm FROM w GROUP BY id, split)
SELECT w.id, w.split, w.term, w.raw / nrm.norm AS weight
FROM w JOIN nrm ON nrm.id = w.id AND nrm.split = w.split"""


TITLE_TFIDF_WEIGHTS = _tfidf("SELECT product_title AS t FROM judged_pairs", "product_title", "raw")

QUERY_TFIDF_WEIGHTS = _tfidf("SELECT search_term AS t FROM judged_pairs", "search_term", "raw")

DESCRIPTION_TFIDF_WEIGHTS = _tfidf(
    "SELECT d.product_description AS t FROM judged_pairs j "
    "LEFT JOIN product_texts d ON d.product_uid = j.product_uid",
    "product_description",
    "(SELECT r.id, r.split, d.product_description FROM raw r "
    "JOIN product_texts d ON d.product_uid = r.product_uid)")


BULLET_TFIDF_WEIGHTS = _tfidf(
    f"SELECT d.bullets AS t FROM judged_pairs j LEFT JOIN ({CONCAT_BULLETS}) d ON d.product_uid = j.product_uid",
    "bullets",
    f"(SELECT r.id, r.split, d.bullets FROM raw r JOIN ({CONCAT_BULLETS}) d ON d.product_uid = r.product_uid)")


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str) and sql.lstrip().upper().startswith(("WITH", "SELECT"))
            and name not in {"WS", "NS", "WORD", "BULLETS_IN", "COLORS_IN", "RAW_PAIRS", "PAIRS",
                             "BRANDS", "BULLET_ROWS", "BULLETS", "COLORS", "ENRICHED", "RARE",
                             "MODAL", "SPELL"}}
