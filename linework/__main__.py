"""Command-line runner: ``spark-submit -m linework JOB INPUT_DIR OUTPUT_DIR [options]``.

Runs one of the jobs that write files, in a session configured by
``spark-submit`` (or a local one), and prints the number of result rows.
With ``--text``, INPUT_DIR is a folder of plain text files and OUTPUT_DIR
receives plain text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linework.plans import baskets, graphs, kinship, loans, pages, roads, signals, text, text_folders, vectors
from linework.streaming import loans as loan_merge
from linework.streaming import words as word_merge

JOBS = {
    "word_count_clean_job": text.word_count_clean_job,
    "word_count_space_job": text.word_count_space_job,
    "loan_difference_job": loans.loan_difference_job,
    "grandparent_pairs_job": kinship.grandparent_pairs_job,
    "frequent_itemsets_job": baskets.frequent_itemsets_job,
    "rank_join_job": pages.rank_join_job,
    "ranked_graph_text_export": pages.ranked_graph_text_export,
    "pagerank_job": pages.pagerank_job,
    "connected_components_job": graphs.connected_components_job,
    "component_tuple_export": graphs.component_tuple_export,
    "euler_circuit_job": roads.euler_circuit_job,
    "knn_classify_job": vectors.knn_classify_job,
    "perceptron_train_job": signals.perceptron_train_job,
    "road_trips_job": roads.road_trips_job,
    "nearest_hub_job": graphs.nearest_hub_job,
    "transitive_closure_bounded": kinship.transitive_closure_bounded,
    "association_rules_job": baskets.association_rules_job,
    "frequent_itemsets_raw_job": baskets.frequent_itemsets_raw_job,
    "knn_choose_k_job": vectors.knn_choose_k_job,
    "file_keywords_job": text.file_keywords_job,
    "word_count_upsert": word_merge.word_count_upsert,
    "outstanding_loans_merge": loan_merge.outstanding_loans_merge,
}

TEXT_JOBS = {
    "word_count_clean_job": text_folders.word_count_clean,
    "word_count_space_job": text_folders.word_count_space,
    "loan_difference_job": text_folders.loan_difference,
    "grandparent_pairs_job": text_folders.grandparent_pairs,
    "frequent_itemsets_job": text_folders.frequent_itemsets,
    "frequent_itemsets_raw_job": text_folders.frequent_itemsets_raw,
}

# Options with the jobs that take them; a job's own default applies where one is not given.
OPTIONS = {
    "n": (int, "itemset size", ("frequent_itemsets_job", "frequent_itemsets_raw_job")),
    "min_support": (float, "least support", ("frequent_itemsets_job", "frequent_itemsets_raw_job", "association_rules_job")),
    "total": (int, "number of transactions", ("frequent_itemsets_raw_job",)),
    "min_confidence": (float, "least confidence", ("association_rules_job",)),
    "generations": (int, "generations to follow", ("transitive_closure_bounded",)),
    "max_rounds": (int, "round limit", ("pagerank_job",)),
    "k": (int, "neighbours, or keywords of a file", ("knn_classify_job", "file_keywords_job")),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linework", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_dir", help="folder holding <table>.parquet, or text files with --text")
    parser.add_argument("output_dir", help="folder for the job's output (reused to resume)")
    parser.add_argument("--text", action="store_true", help="read plain text files and write plain text")
    for name, (kind, meaning, jobs) in OPTIONS.items():
        parser.add_argument("--" + name.replace("_", "-"), type=kind, help=f"{meaning} ({', '.join(jobs)})")
    args = parser.parse_args(argv)
    given = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    if wrong := [name for name in given if args.job not in OPTIONS[name][2]]:
        parser.error(f"{args.job} does not take --{wrong[0].replace('_', '-')}")
    if args.text and args.job not in TEXT_JOBS:
        parser.error(f"{args.job} does not read text files")

    spark = SparkSession.builder.appName(f"linework-{args.job}").getOrCreate()
    job = (TEXT_JOBS if args.text else JOBS)[args.job]
    result = job(spark, args.input_dir, args.output_dir, **given)
    print(f"{args.job}: {result.count()} rows written below {args.output_dir}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
