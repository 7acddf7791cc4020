-- uses: merged_sales as sales_transactions, described_facts
FROM described_facts
