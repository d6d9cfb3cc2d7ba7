"""shelfsense: search-relevance analytics on Apache Spark.

From tables of search queries, products, catalogue attributes and human
relevance grades, shelfsense profiles the data, normalises and spell-corrects
text, builds phrase tables and query expansions, derives query-product match
features and TF-IDF/SVD text embeddings, and trains, stacks and evaluates
tree-ensemble models that score how well a product answers a query.

Every step is a DataFrame job: the work is spread over Spark partitions and
shuffles, and nothing larger than a small statistic is brought to the driver.

Layout
------
sources     reading and writing tables (parquet, CSV, text) and ingest jobs
functions   column expressions: text normalisation, tokens, stemming, ranks
operators   DataFrame -> DataFrame jobs: catalogue, profile, phrases,
            expansion, spelling, features, vectors, models, evaluation
plans       end-to-end jobs of (spark, data_dir) that read the tables
"""

__version__ = "0.1.0"
