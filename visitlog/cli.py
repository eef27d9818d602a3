"""Command line: run one report, or all, from release folders to stored output.

    python -m visitlog.cli Top10 <0|1|2|3> [--counts <folder>] <input folder>... <output folder>
    python -m visitlog.cli MonthlyDist <0|1> <input folder>... <output folder>
    python -m visitlog.cli AllReports --counts <folder> <input folder>... <output folder>

Top10 selectors: 0 visitors, 1 hosts, 2 visitor-host pairs, 3 locations.
MonthlyDist selectors: 0 all records, 1 records for the host POTUS.
With --counts, a ranking also leaves its full count table in that folder.
AllReports runs all six, also over the .zip archives in the input folders, and
needs --counts; each report gets its own subfolder.
Every file of the input folders is read and its first line skipped.  The
exit status is 0 on success, 2 for a bad command line and 1 when a stage
fails; nothing is written for a bad command line.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from visitlog.plans.all_reports import run_all_reports_on_files
from visitlog.plans.releases import resolve_report, run_report


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    counts = None
    if "--counts" in args[:-1]:
        at = args.index("--counts")
        counts = args[at + 1]
        del args[at : at + 2]
    everything = args[:1] == ["AllReports"]
    if len(args) < (3 if everything else 4) or (everything and counts is None):
        print(__doc__, file=sys.stderr)
        return 2
    application, selector, inputs, output = args[0], args[1], args[1 if everything else 2 : -1], args[-1]
    try:
        if not everything:
            resolve_report(application, selector)
    except ValueError as exc:
        print(exc, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"visitlog {application}").getOrCreate()
    try:
        if everything:
            rows = run_all_reports_on_files(spark, inputs, counts, output).collect()
        else:
            rows = run_report(spark, application, selector, inputs, output, counts).collect()
    except Exception as exc:
        print(f"failed: {exc}", file=sys.stderr)
        return 1
    for row in rows:
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
