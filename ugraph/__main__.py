"""Command line for the whole jobs, for use with spark-submit.

    python -m ugraph pruned_top_k --tables /data/graphs --k 1000 --start 0.8 \\
        --output /data/out/pruned_1000

or, on a cluster, ``spark-submit --py-files ugraph.zip ugraph/__main__.py
pruned_top_k ...`` with the same arguments.

Every job reads the Parquet tables in ``--tables`` and publishes its result
under ``--output`` (below the session's checkpoint folder when omitted).
"""

from __future__ import annotations

import argparse
import sys

from ugraph.plans import distribution_jobs, graph_queries, run_queries, text_jobs, topk_jobs

# Job name -> (function, accepted options).
JOBS = {
    "exhaustive_top_k": (topk_jobs.exhaustive_top_k, ("k",)),
    "pruned_top_k": (topk_jobs.pruned_top_k, ("k", "start", "step")),
    "incremental_top_k": (topk_jobs.incremental_top_k, ("k", "start", "step")),
    "ladder_top_k": (topk_jobs.ladder_top_k, ("k",)),
    "ladder_incremental_top_k": (topk_jobs.ladder_incremental_top_k, ("k",)),
    "all_triangles_ranked": (topk_jobs.all_triangles_ranked, ()),
    "text_top_k": (text_jobs.text_top_k, ("k",)),
    "text_pruned_top_k": (text_jobs.text_pruned_top_k, ("k", "start", "step")),
    "text_incremental_top_k": (text_jobs.text_incremental_top_k, ("k", "start", "step")),
    "text_ladder_top_k": (text_jobs.text_ladder_top_k, ("k",)),
    "text_ladder_incremental_top_k": (text_jobs.text_ladder_incremental_top_k, ("k",)),
    "load_edge_lines": (text_jobs.load_edge_lines, ()),
    "graph_profile": (graph_queries.graph_profile, ()),
    "make_uncertain_graphs": (distribution_jobs.make_uncertain_graphs, ()),
    "run_log_report": (run_queries.run_log_report, ()),
}
RESUMABLE = "resumable_pruned_top_k"


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ugraph", description="Run one triangle-analytics job.")
    p.add_argument("job", choices=sorted([*JOBS, RESUMABLE]))
    p.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    p.add_argument("--output", help="folder to publish into (the state folder for the resumable job)")
    p.add_argument("--k", type=int, default=100)
    p.add_argument("--start", type=float, default=0.8)
    p.add_argument("--step", type=float, default=0.1)
    p.add_argument("--show", type=int, default=0, help="print this many result rows")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    from ugraph.session import build_session

    spark = build_session()
    if args.job == RESUMABLE:
        result = topk_jobs.resumable_pruned_top_k(spark, args.tables, k=args.k, start=args.start,
                                                  step=args.step, state_dir=args.output)
    else:
        fn, options = JOBS[args.job]
        kwargs = {o: getattr(args, o) for o in options}
        result = fn(spark, args.tables, output_dir=args.output, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
