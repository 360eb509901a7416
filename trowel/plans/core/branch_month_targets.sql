-- uses: sales_branch_targets
FROM sales_branch_targets
