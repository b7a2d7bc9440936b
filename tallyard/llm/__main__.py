"""Entry point for running corpus jobs with `python -m tallyard.llm` or spark-submit."""

from tallyard.llm.cli import main

if __name__ == "__main__":
    main()
