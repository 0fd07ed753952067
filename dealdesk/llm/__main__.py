"""Run a corpus job from the command line: ``python -m dealdesk.llm JOB DATA_DIR``."""

from __future__ import annotations

from collections.abc import Sequence

from dealdesk import __main__ as command_line
from dealdesk.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.url_verdicts,
    jobs.quality_scores,
    jobs.near_duplicates,
    jobs.similar_pairs,
    jobs.deduplicated_passages,
    jobs.benchmark_overlap,
    jobs.personal_data,
    jobs.packed_pieces,
    jobs.formatted_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of ``JOBS``."""
    command_line.main(argv, {job.__name__: job for job in JOBS})


if __name__ == "__main__":
    main()
