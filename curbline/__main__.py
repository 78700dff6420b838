"""Entry point for ``python -m curbline``, also usable as the ``spark-submit`` application script."""

from curbline.cli import main

if __name__ == "__main__":
    main()
