"""Jobs over the relevance tables in ``data_dir``: catalogue, profile, text.

Each job reads ``<data_dir>/<table>.parquet`` with declared schemas and
returns a lazily planned DataFrame; nothing is computed until the caller
writes or collects the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.functions import text as tx
from shelfsense.functions.partitioning import spread
from shelfsense.functions.stopwords import ENGLISH_STOP_WORDS
from shelfsense.functions.text import whitespace_tokens
from shelfsense.operators import catalog, cleaning, expansion, features, phrases, profile, spelling
from shelfsense.plans.common import load, load_enriched, load_pairs, load_raw_pairs
from shelfsense.session import shared_dir


# -- catalogue ---------------------------------------------------------------

def brand_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and the value of their brand attribute, one row per brand row."""
    return catalog.brand_lookup(load(spark, data_dir, "product_attrs"))


def brand_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products carrying more than one brand row."""
    return catalog.brand_conflicts(load(spark, data_dir, "product_attrs"))


def attributes_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullet rows (Bullet01..Bullet09) of products that have a description row."""
    return catalog.attributes_in_catalog(load(spark, data_dir, "product_attrs"),
                                         load(spark, data_dir, "product_texts"))


def concat_bullets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per described product, its bullets in file order as one lower-case text."""
    return catalog.concat_bullets(load(spark, data_dir, "product_attrs"),
                                  load(spark, data_dir, "product_texts"))


def concat_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, its distinct colour values as one text."""
    return catalog.concat_colors(load(spark, data_dir, "product_attrs"))


def enrich_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair with its description, brand, bullets and colour attached."""
    return load_enriched(spark, data_dir).select(*catalog.ENRICHED_COLUMNS)


# -- profile -----------------------------------------------------------------

def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products in each region of the train/test/attributes Venn diagram."""
    return profile.key_overlap([("train", load(spark, data_dir, "judged_pairs")),
                                ("test", load(spark, data_dir, "unjudged_pairs")),
                                ("attributes", load(spark, data_dir, "product_attrs"))])


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent raw brand values over attribute rows."""
    return profile.top_brands(load(spark, data_dir, "product_attrs"), 5)


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the training grades."""
    return profile.label_histogram(load(spark, data_dir, "judged_pairs"), "relevance", 10)


def top_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent query words of both pair tables, stop words removed."""
    return profile.top_query_words(load_raw_pairs(spark, data_dir), "search_term", 10)


# -- features on raw text ----------------------------------------------------

def length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query length in characters and token counts of query and product texts."""
    return features.length_features(load_enriched(spark, data_dir))


def term_hit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query tokens found in title, description, brand, bullets and colour."""
    return features.term_hit_features(load_enriched(spark, data_dir))


def term_occurrence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of query tokens in the lower-cased title, description and bullets."""
    return features.term_occurrence_features(load_enriched(spark, data_dir))


def coverage_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query-token hits over query length, for title, description and brand."""
    return features.coverage_ratio_features(load_enriched(spark, data_dir))


def extended_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional length, hit and occurrence ratios over query length."""
    return features.extended_ratio_features(load_enriched(spark, data_dir))


def query_coverage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of normalised query tokens found in normalised title, description, brand."""
    pairs, attrs = load_pairs(spark, data_dir), load(spark, data_dir, "product_attrs")
    return features.query_coverage_features(pairs, _descriptions(spark, data_dir), catalog.brand_lookup(attrs))


def first_seen_brand_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand codes numbered by first appearance, train pairs before test pairs."""
    enriched = load_enriched(spark, data_dir)
    return features.first_seen_brand_codes(enriched)


# -- text normalisation ------------------------------------------------------

def _distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_pairs(spark, data_dir).select("product_title").distinct()


def _descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product descriptions spread over all task slots for per-row text work."""
    return spread(load(spark, data_dir, "product_texts"))


def split_glued_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product descriptions with glued words separated, lower-cased."""
    return _descriptions(spark, data_dir).select(
        "product_uid", tx.split_glued_words("product_description").alias("text"))


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product titles with numbers and units rewritten to canonical tokens."""
    return _distinct_titles(spark, data_dir).select(
        "product_title", tx.normalize_units("product_title").alias("normalized"))


def normalize_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product titles with dimension separators rewritten, spaces collapsed."""
    return _distinct_titles(spark, data_dir).select(
        "product_title", tx.normalize_dimensions("product_title").alias("normalized"))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token of the cleaned text columns with its Porter stem."""
    pairs = spread(load_raw_pairs(spark, data_dir))
    descriptions = load(spark, data_dir, "product_texts")
    attrs = load(spark, data_dir, "product_attrs")
    texts = [pairs.select(F.col("search_term").alias("t")),
             pairs.select(F.col("product_title").alias("t")),
             spread(descriptions).select(F.col("product_description").alias("t")),
             spread(catalog.brand_lookup(attrs)).select(F.col("brand").alias("t")),
             catalog.concat_bullets(attrs, descriptions).select(F.col("bullets").alias("t"))]
    union = texts[0]
    for t in texts[1:]:
        union = union.unionByName(t)
    toks = union.select(F.explode(whitespace_tokens(cleaning.normalized("t"))).alias("token"))
    return cleaning.stem_vocabulary(toks)


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with query, title, description, brand and bullets fully cleaned."""
    return cleaning.clean_enriched(load_pairs(spark, data_dir), load(spark, data_dir, "product_texts"),
                                   load(spark, data_dir, "product_attrs")).drop("split_ord")


# -- phrases -----------------------------------------------------------------

def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load_raw_pairs(spark, data_dir).where(F.col("product_title").isNotNull())
            .select("product_uid", "product_title").distinct())


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load_raw_pairs(spark, data_dir).where(F.col("search_term").isNotNull())
            .select("search_term").distinct())


def title_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous trigrams of each product title, short titles backing off."""
    return phrases.gram_table(_titles(spark, data_dir), ["product_uid", "product_title"],
                              whitespace_tokens("product_title"),
                              lambda t: phrases.contiguous_grams(t, 3, " "))


def description_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous bigrams of every lower-cased product description."""
    # dealt by product before the grams are made, so that they are counted where they are
    texts = load(spark, data_dir, "product_texts").where(F.col("product_description").isNotNull()).repartition("product_uid")
    return phrases.gram_table(texts, ["product_uid"], whitespace_tokens(F.lower("product_description")),
                              lambda t: phrases.contiguous_grams(t, 2, " "))


def title_skip_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pairs of product titles at most one token apart."""
    return phrases.gram_table(_titles(spark, data_dir), ["product_uid", "product_title"],
                              whitespace_tokens("product_title"),
                              lambda t: phrases.skip_grams(t, 2, 1, " "))


def query_mixed_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigrams, bigrams and trigrams of every distinct query."""
    return phrases.gram_table(_queries(spark, data_dir), ["search_term"], whitespace_tokens("search_term"),
                              lambda t: phrases.mixed_grams(t, (1, 2, 3), " "))


def query_term_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order-preserving two-token combinations of every distinct query."""
    return phrases.gram_table(_queries(spark, data_dir), ["search_term"], whitespace_tokens("search_term"),
                              lambda t: phrases.term_combinations(t, 2, " "))


def title_term_triple_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order-preserving three-token combinations of every product title."""
    return phrases.gram_table(_titles(spark, data_dir), ["product_uid", "product_title"],
                              whitespace_tokens("product_title"),
                              lambda t: phrases.term_combinations(t, 3, " "))


# -- query expansion ---------------------------------------------------------

def _rare(spark: SparkSession, data_dir: str) -> DataFrame:
    return expansion.rare_title_tokens(load_raw_pairs(spark, data_dir), 0.9)


def rare_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rarest tenth of title tokens, the stop words of query expansion."""
    return _rare(spark, data_dir)


def drop_stop_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles without the rare title tokens, order and repeats kept."""
    out = expansion.drop_stop_tokens(load_raw_pairs(spark, data_dir), _rare(spark, data_dir))
    return out.select("product_title", "kept")


def modal_title_trigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, the commonest title trigram among its pairs."""
    return expansion.modal_title_trigram(load_raw_pairs(spark, data_dir), _rare(spark, data_dir))


def expand_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair with its query's expansion ``alter_query``."""
    modal = modal_title_trigram(spark, data_dir)
    return expansion.expand_queries(load_pairs(spark, data_dir), modal).select(
        "id", "split", "search_term", "alter_query")


def query_expansion_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the expanded query found in the pair's title and description."""
    modal = modal_title_trigram(spark, data_dir)
    pairs = load_pairs(spark, data_dir).join(
        load(spark, data_dir, "product_texts").select("product_uid", "product_description"),
        "product_uid", "left")
    return expansion.query_expansion_hits(expansion.expand_queries(pairs, modal))


# -- spelling ----------------------------------------------------------------

def word_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus words with their frequency plus one."""
    return spelling.word_frequency_model(spread(load(spark, data_dir, "spelling_corpus")))


def catalog_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description words with their frequency plus one (NULL descriptions skipped)."""
    texts = _descriptions(spark, data_dir).where(F.col("product_description").isNotNull())
    return spelling.word_frequency_model(texts, "product_description")


def _spelling_inputs(spark: SparkSession, data_dir: str):
    dictionary = word_frequency_model(spark, data_dir)
    tokens = spelling.letter_tokens(load_raw_pairs(spark, data_dir))
    return tokens, dictionary


def spell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary words at most two edits from each letter-only query token."""
    tokens, dictionary = _spelling_inputs(spark, data_dir)
    return spelling.spell_candidates(tokens, dictionary)


def best_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best correction of every letter-only query token."""
    tokens, dictionary = _spelling_inputs(spark, data_dir)
    return spelling.best_spelling(tokens, spelling.spell_candidates(tokens, dictionary))


def spelling_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-only query tokens per spelling tier."""
    return spelling.spelling_tier_counts(best_spelling(spark, data_dir))


def correct_query_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct query with its letter-only tokens spell-corrected."""
    return spelling.correct_queries(load_raw_pairs(spark, data_dir), best_spelling(spark, data_dir))


def query_rewrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct query with its spelling corrected whatever its case, and an expansion without filler words."""
    pairs = load_raw_pairs(spark, data_dir)
    lower = pairs.select(F.lower("search_term").alias("search_term"))
    tokens = spelling.letter_tokens(lower)
    best = spelling.best_spelling(tokens, spelling.spell_candidates(tokens, word_frequency_model(spark, data_dir)))
    modal = expansion.modal_title_trigram(pairs, _rare(spark, data_dir), base_stops=ENGLISH_STOP_WORDS)
    return expansion.query_rewrites(pairs, spelling.correct_queries(lower, best), modal)


def caseless_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the corrected query found in title, description, brand, bullets and colour, ignoring case."""
    return features.caseless_match_features(load_enriched(spark, data_dir), query_rewrite_table(spark, data_dir))


# -- ingest and evaluation ---------------------------------------------------

def ingest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated pairs of both tables, written partitioned by split and read back."""
    from shelfsense.session import job_dir
    from shelfsense.sources import ingest
    res = ingest.ingest_pairs(load(spark, data_dir, "judged_pairs"), load(spark, data_dir, "unjudged_pairs"),
                              job_dir(spark, "ingest_pairs", data_dir))
    return res.valid


def ingest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rows without blank lines, written clustered by product and read back."""
    from shelfsense.session import job_dir
    from shelfsense.sources import ingest
    res = ingest.ingest_attributes(load(spark, data_dir, "product_attrs"),
                                   job_dir(spark, "ingest_attributes", data_dir))
    return res.valid


def ingest_held_out_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hidden grades with a ``scored`` flag, written and read back."""
    from shelfsense.session import job_dir
    from shelfsense.sources import ingest
    res = ingest.ingest_held_out_grades(load(spark, data_dir, "held_out_grades"),
                                        job_dir(spark, "ingest_held_out_grades", data_dir))
    return res.valid


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four folds of the judged pairs, dealt round-robin within each grade."""
    from shelfsense.operators.evaluation import stratified_folds as folds
    return folds(load(spark, data_dir, "judged_pairs"), "relevance", 4)


# -- TF-IDF and LSA ------------------------------------------------------------

def _text_tfidf(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    from shelfsense.operators import vectors
    idf = vectors.fit_idf(load(spark, data_dir, "judged_pairs"), text)
    pairs = load_raw_pairs(spark, data_dir).select("id", "split", text)
    texts = pairs.where(F.col(text).isNotNull()).select(text).distinct()
    weights = vectors.tfidf_weights(texts, [text], text, idf)
    return pairs.join(weights, text).select("id", "split", "term", "weight")


def title_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of title terms for every pair, fitted on the judged pairs."""
    return _text_tfidf(spark, data_dir, "product_title")


def query_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of query terms for every pair, fitted on the judged pairs."""
    return _text_tfidf(spark, data_dir, "search_term")


def description_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of description terms for every pair, fitted on the judged pairs."""
    return _product_tfidf(spark, data_dir, _descriptions(spark, data_dir), "product_description")


def bullet_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of bullet terms for every pair, fitted on the judged pairs."""
    bullets = catalog.concat_bullets(load(spark, data_dir, "product_attrs"), load(spark, data_dir, "product_texts"))
    return _product_tfidf(spark, data_dir, bullets, "bullets")


def _product_tfidf(spark: SparkSession, data_dir: str, texts: DataFrame, text: str) -> DataFrame:
    """Weights of a text that belongs to the product: it counts once per judged pair.

    They are computed once per product and joined to the pairs.
    """
    from shelfsense.operators import vectors
    texts = texts.select("product_uid", text)
    per_product = (load(spark, data_dir, "judged_pairs").groupBy("product_uid")
                   .agg(F.count(F.lit(1)).alias("_rows")))
    fit = per_product.join(texts, "product_uid", "left")
    idf = vectors.fit_idf(fit, text, rows="_rows")
    weights = vectors.tfidf_weights(texts.where(F.col("product_uid").isNotNull()), ["product_uid"], text, idf)
    pairs = load_raw_pairs(spark, data_dir).select("id", "split", "product_uid")
    return pairs.join(weights, "product_uid").select("id", "split", "term", "weight")


def title_lsa_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest singular values of the judged titles' TF-IDF matrix, largest first."""
    from shelfsense.operators import vectors
    titles = load(spark, data_dir, "judged_pairs").where(F.col("product_title").isNotNull())
    mult = titles.groupBy(F.col("product_title").alias("doc")).agg(F.count(F.lit(1)).alias("mult"))
    idf = vectors.fit_idf(load(spark, data_dir, "judged_pairs"), "product_title")
    _, sigma = vectors.fit_svd(vectors.tfidf_weights(mult, ["doc"], "doc", idf), mult, k=10)
    return spark.createDataFrame([(i, float(s) if s > 1e-6 * sigma[0] else 0.0) for i, s in enumerate(sigma, 1)],
                                 "component int, singular_value double")


def title_lsa_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-dimensional LSA embedding of every pair's title (10 rows per pair)."""
    from shelfsense.operators import vectors
    judged = load(spark, data_dir, "judged_pairs")
    idf = vectors.fit_idf(judged, "product_title")
    pairs = load_raw_pairs(spark, data_dir).select("id", "split", "product_title")
    titles = pairs.where(F.col("product_title").isNotNull()).select("product_title").distinct()
    shared_dir(spark)
    # used twice, by the fit and for the embedding
    weights = vectors.tfidf_weights(titles, ["product_title"], "product_title", idf) \
        .withColumnRenamed("product_title", "doc").checkpoint(eager=True)
    mult = (judged.where(F.col("product_title").isNotNull()).groupBy("product_title")
            .agg(F.count(F.lit(1)).alias("mult")).withColumnRenamed("product_title", "doc"))
    fit_entries = weights.join(mult.select("doc"), "doc", "left_semi")
    v, _ = vectors.fit_svd(fit_entries, mult, k=10)
    emb = vectors.project(weights, v).withColumnRenamed("doc", "product_title")
    j = pairs.join(emb, "product_title", "left")
    stacked = F.array(*[F.struct(F.lit(c).alias("component"),
                                 F.coalesce(F.col(f"c{c}"), F.lit(0.0)).alias("value")) for c in range(1, 11)])
    return j.select("id", "split", F.explode(stacked).alias("e")).select(
        "id", "split", F.col("e.component").cast("int").alias("component"), F.col("e.value").alias("value"))
