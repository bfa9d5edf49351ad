from retail_star.cli import main

main()
