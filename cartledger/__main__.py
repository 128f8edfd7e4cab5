"""Run with `python -m cartledger`, or pass this file to spark-submit."""

from cartledger.cli import main

if __name__ == "__main__":
    main()
