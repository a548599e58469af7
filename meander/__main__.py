from meander.cli import main

main()
