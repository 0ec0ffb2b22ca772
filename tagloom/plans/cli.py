"""Command-line runner for the batch jobs, e.g. with spark-submit.

    python -m tagloom.plans.cli clean    <tweet_lines> <tweets_out> [--rejected <folder>] [--text]
    python -m tagloom.plans.cli count    <tweets> <report_out>
    python -m tagloom.plans.cli top      <tweets> <counts_out> <top_out> [--k 10] [--as-coded]
    python -m tagloom.plans.cli by-user  <tweets> <user_hashtags_out>
    python -m tagloom.plans.cli triplets <user_hashtags> <edges_out> <user_popular_out> <triplets_out> [--threshold 100]
    python -m tagloom.plans.cli analysis <triplet_users> <tokens_out> [--counts <out>] [--top <out>] [--k 10]
    python -m tagloom.plans.cli all      <tweet_lines> <root> [--k 10] [--threshold 100] [--text]

``--text`` reads JSON-lines capture files instead of the parquet capture table.  On a
cluster, submit this module with spark-submit and the package on the Python path.  Any failure raises, so a shell chain of jobs stops at the first error.
"""

from __future__ import annotations

import argparse

from tagloom.plans import jobs
from tagloom.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagloom")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("clean")
    p.add_argument("lines")
    p.add_argument("out")
    p.add_argument("--rejected")
    p.add_argument("--text", action="store_true")
    p = sub.add_parser("count")
    p.add_argument("tweets")
    p.add_argument("report")
    p = sub.add_parser("top")
    p.add_argument("tweets")
    p.add_argument("counts")
    p.add_argument("top")
    p.add_argument("--k", type=int, default=10)
    p.add_argument("--as-coded", action="store_true")
    p = sub.add_parser("by-user")
    p.add_argument("tweets")
    p.add_argument("out")
    p = sub.add_parser("triplets")
    p.add_argument("user_hashtags")
    p.add_argument("edges")
    p.add_argument("user_popular")
    p.add_argument("out")
    p.add_argument("--threshold", type=int, default=100)
    p = sub.add_parser("analysis")
    p.add_argument("triplet_users")
    p.add_argument("tokens")
    p.add_argument("--counts")
    p.add_argument("--top")
    p.add_argument("--k", type=int, default=10)
    p = sub.add_parser("all")
    p.add_argument("lines")
    p.add_argument("root")
    p.add_argument("--k", type=int, default=10)
    p.add_argument("--threshold", type=int, default=100)
    p.add_argument("--text", action="store_true")
    args = parser.parse_args(argv)

    spark = get_session(f"tagloom-{args.job}")
    if args.job == "clean":
        print(jobs.run_clean(spark, args.lines, args.out, args.rejected, from_text=args.text))
    elif args.job == "count":
        jobs.run_count(spark, args.tweets, args.report)
    elif args.job == "top":
        jobs.run_top(spark, args.tweets, args.counts, args.top, args.k, args.as_coded)
    elif args.job == "by-user":
        jobs.run_by_user(spark, args.tweets, args.out)
    elif args.job == "triplets":
        jobs.run_triplets(spark, args.user_hashtags, args.edges, args.user_popular, args.out, args.threshold)
    elif args.job == "analysis":
        jobs.run_triplet_analysis(spark, args.triplet_users, args.tokens, args.counts, args.top, args.k)
    else:
        run = jobs.run_all(spark, args.lines, args.root, args.k, args.threshold, from_text=args.text)
        jobs.output_row_counts(spark, run).show(truncate=False)


if __name__ == "__main__":
    main()
