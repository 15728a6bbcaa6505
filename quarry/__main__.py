"""Command line: ``python -m quarry wordcount IN OUT`` or ``python -m quarry run JOB TABLES OUT``.

``wordcount`` reads text files and writes ``(word,cnt)`` lines, most frequent first.
``run`` runs one job from ``quarry.queries`` (``module.function``, for example
``news.news_keywords_top10``) over a folder of input tables and writes its result
as Parquet.  Both refuse to overwrite an existing output folder.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("wordcount", help="count words of text files")
    wc.add_argument("input")
    wc.add_argument("output")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", help="module.function inside quarry.queries")
    run.add_argument("tables")
    run.add_argument("output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "wordcount":
        from quarry.queries.text import word_count_job
        word_count_job(spark, args.input, args.output)
    else:
        module_name, function_name = args.job.rsplit(".", 1)
        job = getattr(importlib.import_module(f"quarry.queries.{module_name}"), function_name)
        job(spark, args.tables).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
