"""Entry point for ``python -m tillhouse.llm``; can also be passed to ``spark-submit``."""

from tillhouse.llm.cli import main

if __name__ == "__main__":
    main()
