import sys

from submart.cli import main

sys.exit(main())
