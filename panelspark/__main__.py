import sys

from panelspark.cli import main

sys.exit(main())
