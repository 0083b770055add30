from isotherm.cli import main

raise SystemExit(main())
