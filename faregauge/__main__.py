"""Entry point for `python -m faregauge` and for `spark-submit`."""

from faregauge.cli import main

if __name__ == "__main__":
    main()
