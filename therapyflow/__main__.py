from therapyflow.cli import main

main()
