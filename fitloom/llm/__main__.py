"""Entry point for ``python -m fitloom.llm``, the CLI for the corpus jobs."""

from fitloom.cli import main
from fitloom.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
