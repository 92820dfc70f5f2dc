"""nearspark: near-duplicate and set-similarity detection on Apache Spark.

The library turns documents into shingle sets and MinHash signatures (or reads
precomputed signature matrices), groups likely matches with banded
locality-sensitive hashing, and computes exact Jaccard similarity so that
candidates can be verified, clustered and deduplicated.

Every operator is a plain function from DataFrames to DataFrames built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
