import sys

from cardsieve.llm.jobs import main

sys.exit(main())
