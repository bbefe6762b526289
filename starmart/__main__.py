"""Run a job with ``python -m starmart``, or pass this file to ``spark-submit``."""

from starmart.cli import main

if __name__ == "__main__":
    main()
