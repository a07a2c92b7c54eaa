import sys

from cabstand.cli import main

sys.exit(main())
