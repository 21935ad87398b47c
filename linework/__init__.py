"""linework: Spark jobs over line-oriented text tables.

The library turns raw landing tables of text lines (corpora, loan logs, family
trees, till baskets, web links, graphs, labelled vectors and signed points)
into typed DataFrames and runs the classic batch analytics on them as Spark
plans: word counts, set difference, two-hop and transitive relationships,
frequent itemsets, PageRank, connected components, Euler circuit tests,
k-nearest-neighbour classification and perceptron training.

Layout:

* ``linework.sources``   table loading, line parsers with quarantine, text writers
* ``linework.functions`` column expressions (tokenising, number checks, vectors)
* ``linework.operators`` DataFrame -> DataFrame steps
* ``linework.plans``     named jobs that read a folder of tables and run a pipeline
* ``linework.streaming`` incremental versions of the jobs over landing streams
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
