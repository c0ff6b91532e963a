from sheafmill.cli import main

main()
