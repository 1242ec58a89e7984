from wagemill.cli import main

raise SystemExit(main())
