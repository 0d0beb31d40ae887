"""Run the daily refresh: ``python -m civiclens <tables> <output> [as_of] [--publish <folder>]``.

Writes every trend, feed and housing output under the output folder, then
the updated source state, and prints one line per output with its row
count.  Any failing output stops the run with an error before the state is
written.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
from pathlib import Path

from civiclens.plans.refresh import nightly_refresh
from civiclens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="civiclens", description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder for the outputs (must not exist yet)")
    parser.add_argument("as_of", nargs="?", default=dt.date.today().isoformat(),
                        help="report date, YYYY-MM-DD (today by default)")
    parser.add_argument("--publish", default=None,
                        help="folder kept across runs for the per-category outputs")
    parser.add_argument("--captions", default=None,
                        help="local JSON file of caption templates by feed category")
    args = parser.parse_args(argv)
    templates = json.loads(Path(args.captions).read_text(encoding="utf-8")) if args.captions else None
    spark = build_session()
    summary = nightly_refresh(spark, args.tables, args.output, dt.date.fromisoformat(args.as_of),
                              publish_root=args.publish, caption_templates=templates)
    for row in summary.collect():
        print(f"{row.output}\t{row.rows}")


if __name__ == "__main__":
    main()
