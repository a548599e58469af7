from meander.llm.cli import main

main()
