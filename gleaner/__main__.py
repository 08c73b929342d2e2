"""Run one job over a folder of input tables and write its result as Parquet.

    python -m gleaner JOB DATA_DIR OUT_DIR
    spark-submit --py-files gleaner.zip -m gleaner ...   (or the file path)
    python -m gleaner --list

JOB is the name of a function in ``gleaner.plans`` taking ``(spark, data_dir)``.
OUT_DIR must not exist yet. Settings such as the master, shuffle partitions and
``spark.checkpoint.dir`` come from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import inspect
import sys

from gleaner.plans import archive, ingest, postings, steps, table, topic

PLAN_MODULES = (archive, topic, table, postings, ingest, steps)


def jobs() -> dict:
    """Every job of the plan modules: public functions of ``(spark, data_dir)``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if argv[:1] == ["--list"]:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if len(argv) != 3 or argv[0] not in available:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    from gleaner.session import get_session
    name, data_dir, out_dir = argv
    spark = get_session(app_name=f"gleaner {name}")
    available[name](spark, data_dir).write.mode("errorifexists").parquet(out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
