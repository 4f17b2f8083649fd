"""tabml: training, scoring, evaluation and clustering of large tables on Spark.

Every pass over the rows is a Spark DataFrame job; only model-sized state
(weight vectors, split decisions, centres, d x d matrices) reaches the driver.
Fitted models are DataFrames you can query and store.

Subpackages:

- ``sources``   reading and validating raw tables (CSV ingest, upserts, configs)
- ``functions`` column expressions: hashing, distances, metrics, ordered scans
- ``operators`` estimators: linear models, trees, ensembles, boosting,
                neighbours, k-means, DBSCAN, agglomeration, PCA, sampling
- ``plans``     end-to-end jobs over a folder of tables
- ``streaming`` Structured Streaming scorers and running evaluations
"""

__version__ = "0.1.0"
