"""Command-line entry point for ``python -m chartspark`` and spark-submit."""

from chartspark.cli import main

if __name__ == "__main__":
    main()
