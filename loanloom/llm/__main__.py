"""Command-line entry point for the corpus jobs: ``python -m loanloom.llm JOB``."""

from loanloom.cli import main
from loanloom.llm import jobs

main(modules=[jobs])
