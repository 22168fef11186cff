from quotelake.cli import main

main()
