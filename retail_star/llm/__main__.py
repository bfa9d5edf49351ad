from retail_star.cli import main
from retail_star.llm import jobs

main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
