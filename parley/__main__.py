"""Command line for the pipeline stages, for schedulers and ``spark-submit``.

    python -m parley ingest      --export-root R --silver S --progress P
    python -m parley full-load   --export-root R --silver S --progress P --gold G --control C
    python -m parley incremental --export-root R --silver S --progress P --gold G --control C
    python -m parley refresh     --export-root R --silver S --progress P --gold G --control C
    python -m parley reingest    --export-root R --silver S --progress P --control C
    python -m parley changes     --export-root R --silver S --progress P
    python -m parley compact     --export-root R --silver S --progress P --gold G --control C
    python -m parley refresh-senders  (as compact)
    python -m parley repair           (as compact)

``--entities`` (comma-separated) defaults to the transcript and user entities; ``--hours``
is the fixed wall-clock shift (default -4). ``--max-files`` bounds the files of one micro-batch, so
that a long backlog is read in steps. With ``--silver-schema``, loads also name the silver tables in
the session's catalog below that schema, and gold as ``--target`` (``schema.table``) says. Each command
prints one JSON line.
"""

from __future__ import annotations

import argparse
import json

from parley.plans import loads, refresh
from parley.plans.erasure import enforce_erasures
from parley.plans.repair import repair_gold
from parley.session import build_session
from parley.sources import manifest
from parley.sources.gold_store import compact_gold
from parley.sources.manifest import split_entity_list
from parley.streaming import ingest as ing
from parley.streaming.changed_files import ingest_changes

DEFAULT_ENTITIES = "conversationtranscript,systemuser"


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="parley")
    p.add_argument("command", choices=["ingest", "full-load", "incremental", "refresh", "reingest", "changes", "compact", "refresh-senders", "repair"])
    p.add_argument("--export-root", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--progress", required=True)
    p.add_argument("--gold")
    p.add_argument("--control")
    p.add_argument("--target", default=loads.DEFAULT_TARGET)
    p.add_argument("--entities", default=DEFAULT_ENTITIES)
    p.add_argument("--logical-root")
    p.add_argument("--hours", type=int, default=-4)
    p.add_argument("--max-files", type=int)
    p.add_argument("--silver-schema")
    p.add_argument("--master")
    p.add_argument("--checkpoint-dir")
    return p


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=None, checkpoint_dir=args.checkpoint_dir)
    store = ing.SilverStore(args.silver, args.progress)
    entities = split_entity_list(args.entities)
    target = loads.GoldTarget(args.gold or "", args.control or "", target=args.target)
    if args.command not in ("ingest", "changes") and not args.control:
        raise SystemExit("--control is required for loads and re-ingest")
    if args.command not in ("ingest", "changes", "reingest") and not args.gold:
        raise SystemExit("--gold is required for loads")
    if args.command == "ingest":
        out = {"batches": ing.ingest(spark, args.export_root, entities, store, args.logical_root, args.max_files)}
    elif args.command == "changes":
        out = {"batches": ingest_changes(spark, args.export_root, entities, store, args.logical_root)}
    elif args.command == "compact":
        compact_gold(spark, target.gold_path)
        out = {}
    elif args.command == "refresh-senders":
        users = ing.read_silver(spark, store, args.export_root, refresh.USERS)
        out = {"rewritten": loads.refresh_senders(spark, users, target)}
    elif args.command == "repair":
        enforce_erasures(spark, store)
        t = ing.read_silver(spark, store, args.export_root, refresh.TRANSCRIPTS)
        u = ing.read_silver(spark, store, args.export_root, refresh.USERS)
        out = {"repaired": repair_gold(spark, t, u, target, args.hours).count()}
    elif args.command == "reingest":
        # The reset comes first: if the re-ingest stops half-way, incremental loads ask for a full one
        # instead of taking the restarted batch numbers for old ones.
        manifest.require_entities(manifest.read_manifest_file(spark, args.export_root), entities)
        loads.reset_target(spark, target)
        out = {"batches": ing.full_reingest(spark, args.export_root, entities, store, args.logical_root,
                                            args.max_files)}
    elif args.command == "full-load":
        written: dict = {}
        version = refresh.initial_load(spark, args.export_root, store, target, args.hours, args.logical_root, written,
                                       args.max_files)
        out = {"baseline": version, "written": written}
    elif args.command == "incremental":
        enforce_erasures(spark, store)
        t = ing.read_silver(spark, store, args.export_root, refresh.TRANSCRIPTS)
        u = ing.read_silver(spark, store, args.export_root, refresh.USERS)
        inc = loads.incremental_load(spark, t, u, target, args.hours)
        out = {"baseline": inc.baseline, "latest": inc.latest, "loaded": inc.pending, "written": inc.written}
    else:
        inc = refresh.refresh(spark, args.export_root, store, target, args.hours, args.logical_root, args.max_files)
        out = {"baseline": inc.baseline, "latest": inc.latest, "loaded": inc.pending, "written": inc.written}
    if args.silver_schema and args.command in ("full-load", "incremental", "refresh"):
        refresh.name_tables(spark, args.export_root, store, target, args.silver_schema)
    print(json.dumps({"command": args.command, **out}))
    return out


if __name__ == "__main__":
    main()
