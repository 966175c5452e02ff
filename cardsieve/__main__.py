import sys

from cardsieve.cli import main

sys.exit(main())
