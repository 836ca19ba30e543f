from fraudsieve.cli import main

main()
