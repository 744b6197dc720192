"""Entry point for running the corpus reports with ``python -m starmill.llm``."""

from starmill.llm.cli import main

if __name__ == "__main__":
    main()
