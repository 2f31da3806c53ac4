"""salespulse: retail sales and social-post analytics on Apache Spark.

The library loads messy `;`-delimited sales files into a typed staging table,
keeps count summaries by month, brand and product line, and searches, cleans
and exports archived social posts that name the company or its best-selling
line. Everything is expressed with DataFrame / Spark SQL / Structured
Streaming operators so that Catalyst plans the work and it scales out.
"""

__version__ = "0.1.0"
