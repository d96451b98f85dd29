import sys

from latewatch.cli import main

sys.exit(main())
