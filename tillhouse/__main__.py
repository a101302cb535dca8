"""Command-line entry point for the scheduled job: `python -m tillhouse ROOT [options]`."""

import argparse
import logging
from collections.abc import Sequence

from tillhouse.jobs.warehouse import LOCATIONS, WarehouseConfig, run_job
from tillhouse.plans.audits import compute_control_totals
from tillhouse.session import build_session
from tillhouse.sources.catalog import Namespaces
from tillhouse.sources.claims import LEASE_SECONDS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="Update the sales warehouse from its landing folder."
    )
    add = parser.add_argument
    add("root", help="folder of the warehouse, on storage that all executors share")
    for location in LOCATIONS:
        add(f"--{location}", metavar="FOLDER", help=f"instead of ROOT/{location}")
    add(
        "--full-refresh",
        action="store_true",
        help="forget all progress and read every file again",
    )
    add(
        "--publish",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="name the tables in PREFIXgold and so on",
    )
    add(
        "--fail-on-missing-ids",
        action="store_true",
        help="abort on rows without an id instead of setting them aside",
    )
    add(
        "--strict-types",
        action="store_true",
        help="abort on dates and numbers that Silver cannot hold",
    )
    add(
        "--evolve-schema",
        action="store_true",
        help="add a Bronze column for each new field",
    )
    add(
        "--infer-schema",
        action="store_true",
        help="keep every field in Bronze, under an inferred type",
    )
    add(
        "--incremental-fact",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="append to Gold, or rebuild it",
    )
    add(
        "--max-bytes-per-batch",
        type=int,
        metavar="BYTES",
        help="ingest a backlog in steps of this size",
    )
    add(
        "--queue-seconds",
        type=float,
        default=0,
        metavar="SECONDS",
        help="wait this long for a run in progress",
    )
    add(
        "--lease-seconds",
        type=float,
        default=LEASE_SECONDS,
        metavar="SECONDS",
        help="until a killed run is replaced",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    config = WarehouseConfig.under(
        args.root,
        **{
            location: path
            for location in LOCATIONS
            if (path := getattr(args, location))
        },
        namespaces=None if args.publish is None else Namespaces.prefixed(args.publish),
        set_aside_missing_ids=not args.fail_on_missing_ids,
        strict_types=args.strict_types,
        evolve_schema=args.evolve_schema,
        infer_schema=args.infer_schema,
        incremental_fact=args.incremental_fact,
        max_bytes_per_batch=args.max_bytes_per_batch,
        queue_seconds=args.queue_seconds,
        lease_seconds=args.lease_seconds,
    )
    warehouse = run_job(build_session(), config, full_refresh=args.full_refresh)
    compute_control_totals(warehouse.read()).orderBy("tabla").show(truncate=False)


if __name__ == "__main__":
    main()
