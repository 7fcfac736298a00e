from churnlab.cli import main
from churnlab.llm import jobs

main(areas=[jobs])
