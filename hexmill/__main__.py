from hexmill.cli import main

main()
