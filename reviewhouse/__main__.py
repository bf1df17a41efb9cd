import sys

from reviewhouse.cli import main

sys.exit(main())
