"""Entry point for ``spark-submit`` and ``python -m wingledger``."""

from wingledger.cli import main

if __name__ == "__main__":
    main()
