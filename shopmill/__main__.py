"""Entry point for `python -m shopmill` and for spark-submit."""

from shopmill.cli import main

if __name__ == "__main__":
    main()
