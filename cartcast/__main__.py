from cartcast.plans.cli import main

main()
