"""CLI entry point: ``python -m chalkline list`` and ``python -m chalkline run JOB DATA_DIR``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from chalkline.jobs import get_all_jobs
from chalkline.session import build_session
from chalkline.sources.storage import escape_glob
from chalkline.streaming.arrivals import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and show the first rows of its result."""
    jobs = get_all_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job_fn in jobs.items():
            print(f"{name:30} {inspect.getdoc(job_fn).splitlines()[0]}")
        return

    options = dict(args.set)
    if args.out:
        options["out_dir"] = args.out
    if args.files_per_batch or args.poll_every:
        options["pace"] = TriggerConfig(args.files_per_batch, args.poll_every)
    accepted_params = list(inspect.signature(jobs[args.job]).parameters)[2:]
    if unknown_params := [name for name in options if name not in accepted_params]:
        accepted_text = ", ".join(accepted_params) or "nothing"
        parser.error(
            f"{args.job} has no {unknown_params[0]}; it takes: {accepted_text}"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)
    spark = build_session(args.local_cores)
    try:
        result_df = jobs[args.job](spark, args.data_dir, **options)
    except FileNotFoundError as exc:
        parser.exit(1, f"{exc}\n")
    if args.save_result:
        result_df.write.parquet(args.save_result)
        result_df = spark.read.parquet(escape_glob(args.save_result))
    result_df.show()


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chalkline")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names, metavar="JOB")
    run.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the input tables"
    )
    run.add_argument("--out", help="the folder for a job's own outputs")
    run.add_argument(
        "--save-result", metavar="PATH", help="a new Parquet folder for the result"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="a parameter of the job; the value is JSON, or else text",
    )
    run.add_argument(
        "--files-per-batch", type=int, help="for a stream, the most files in a batch"
    )
    run.add_argument("--poll-every", help="keep a stream running, e.g. '1 minute'")
    run.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
