"""Entry point for ``python -m kitwright.queries`` and for ``spark-submit``."""

from kitwright.queries.runner import main

if __name__ == "__main__":
    main()
